"""Streaming measure job and streaming completeness monitor."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.operators import completeness as comp
from benchlens.operators import stream as st
from benchlens.operators import telemetry as tm
from benchlens.operators import workload as wl
from benchlens.plans.measurement import MEASURED_COLUMNS, result_rows
from benchlens.session import reliable_checkpoint
from benchlens.sinks import writers as wr
from benchlens.streaming.requests import RequestLog, part_of, read_stream, run_until_caught_up, together
from benchlens.streaming.telemetry import ReadingLog, changed_spans

RUN_SCHEMA = "run_name string, vmrss_kb bigint, nodes array<struct<node_idx: int, node: string>>"
COUNT_SCHEMA = "run_name string, recorded bigint, finished bigint, warmups bigint"


class MeasuredRuns:
    """Result rows under ``out``: ``results`` (CSV) has a folder for each run, ``measured`` (Parquet) one for each micro-batch.

    Inside a run's folder, rows lie by the micro-batch that closed their request.
    What arrives later (node readings, a new node of the run, a higher memory
    peak) replaces exactly the parts whose rows it changes. In ``measured``, the
    latest micro-batch that holds a part (``run_name``, ``part``) counts.
    """

    def __init__(self, spark: SparkSession, plans: DataFrame, out: str):
        self.spark, self.plans, self.out = spark, plans, out
        self.log, self.readings = RequestLog(spark, f"{out}/requests"), ReadingLog(spark, f"{out}/readings")

    def _runs(self, batch_id: int) -> DataFrame:
        """Memory peak and nodes of every run so far; a row for each run."""
        if batch_id < 0:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(f"{self.out}/runs/batch_id={batch_id}")

    def _changed_runs(self, readings: DataFrame, status: DataFrame, batch_id: int) -> DataFrame:
        """Bring the runs' facts up to date and return the runs whose facts changed."""
        before = self._runs(batch_id - 1)
        peaks = tm.decode_memory_samples(status).groupBy("run_name").agg(F.max("vmrss_kb").alias("vmrss_kb"))
        nodes = readings.groupBy("run_name").agg(F.collect_set(F.struct("node_idx", "node")).alias("nodes"))
        facts = before.unionByName(peaks, True).unionByName(nodes, True).groupBy("run_name").agg(
            F.max("vmrss_kb").alias("vmrss_kb"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("nodes")))).alias("nodes")
        )
        facts.write.mode("overwrite").parquet(f"{self.out}/runs/batch_id={batch_id}")
        return self._runs(batch_id).exceptAll(before).select("run_name")

    def _measure(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Result rows of tagged requests from all readings and snapshots so far."""
        runs = self._runs(batch_id)
        nodes = runs.select("run_name", F.explode("nodes").alias("n")).select("run_name", "n.node", "n.node_idx")
        usage = self.readings.usage(requests.where("start_ts is not null and end_ts is not null").select("run_name", "request_id", "start_ts", "end_ts"))
        return result_rows(requests, tm.pack_request_nodes(requests, nodes, usage), tm.peak_memory(runs))

    def _tagged(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Planned requests with their metrics and markers, and the ids of malformed ones."""
        metrics = reliable_checkpoint(st.request_metrics_from_fold(st._fold(st.decode_lines(rows)), keep=("start_ts", "end_ts")).drop("text"))
        tagged = wl.tag_measurements(metrics, self.plans, keep=tuple(c for c in metrics.columns if c not in ("run_name", "request_id")))
        return tagged, metrics.where("malformed_chunks > 0").select("request_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        closed = self.log.add(part_of(batch, "lines"), batch_id)
        new_readings = self.readings.add(part_of(batch, "readings"), batch_id)
        tagged, malformed = self._tagged(closed)
        tagged.write.mode("overwrite").parquet(f"{self.out}/tagged/batch_id={batch_id}")
        closed.join(malformed, "request_id", "left_semi").write.mode("overwrite").parquet(f"{self.out}/quarantine/batch_id={batch_id}")

        stored = self.spark.read.schema(f"{tagged.schema.toDDL()}, batch_id bigint").parquet(f"{self.out}/tagged")
        parts = stored.select("run_name", "batch_id")
        late = changed_spans(self.log, new_readings, batch_id).select("run_name", "batch_id")
        runs = self._changed_runs(new_readings, part_of(batch, "memory"), batch_id)
        changed = reliable_checkpoint(parts.join(runs, "run_name", "left_semi").union(late).distinct())
        requests = reliable_checkpoint(stored.join(changed, ["run_name", "batch_id"], "left_semi"))
        measured = f"{self.out}/measured/batch_id={batch_id}"
        self._measure(requests, batch_id).select(*MEASURED_COLUMNS, F.col("batch_id").alias("part")).write.mode("overwrite").parquet(measured)
        wr.write_result_parts(self.spark.read.parquet(measured).withColumnRenamed("part", "batch_id"), f"{self.out}/results")

    def write_unfinished(self) -> None:
        """Result rows of requests that are still open, as far as their rows have arrived."""
        tagged, _ = self._tagged(self.log.open_rows())
        last = self.spark.read.schema(f"{RUN_SCHEMA}, batch_id bigint").parquet(f"{self.out}/runs").agg(F.max("batch_id")).first()[0]
        self._measure(tagged, -1 if last is None else last).select(*MEASURED_COLUMNS).write.mode("overwrite").parquet(f"{self.out}/unfinished")


def stream_measure_runs(spark: SparkSession, stream_source: str, readings_source: str, status_source: str, plans: DataFrame,
                        out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Add result rows to the folder of their run as requests close, until all three sources are read.

    ``plans`` is the run plans table (static, one row per run). Malformed requests
    are quarantined with their raw rows instead of measured. Requests that never
    close are written to ``out/unfinished`` when the sources are read.
    """
    runs = MeasuredRuns(spark, plans, out)
    sources = {"lines": stream_source, "readings": readings_source, "memory": status_source}
    run_until_caught_up(together(**{name: read_stream(spark, path, max_files) for name, path in sources.items()}), runs.write_batch, checkpoint)
    runs.write_unfinished()


def read_measured(spark: SparkSession, out: str) -> DataFrame:
    """Result rows of all requests that the stream has measured."""
    written = spark.read.parquet(f"{out}/measured")
    latest = written.groupBy("run_name", "part").agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, ["run_name", "part", "batch_id"]).select(*MEASURED_COLUMNS).union(spark.read.parquet(f"{out}/unfinished"))


def completeness_writer(spark: SparkSession, plans: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    """Keeps recorded and finished requests per run in ``out/counts``, a version for each micro-batch.

    Takes the first sight of each request and of each end marker, so counts are
    added up without reading earlier requests again.
    """

    def write_batch(facts: DataFrame, batch_id: int) -> None:
        counts = comp.run_counts(facts, plans)
        if batch_id:
            counts = counts.unionByName(spark.read.schema(COUNT_SCHEMA).parquet(f"{out}/counts/batch_id={batch_id - 1}"))
        counts.groupBy("run_name").agg(*[F.sum(c).alias(c) for c in ("recorded", "finished", "warmups")]).write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    return write_batch


def stream_run_completeness(spark: SparkSession, stream_source: str, plans: DataFrame, out: str, checkpoint: str,
                            max_files: int | None = None) -> None:
    """Current counts per run as token rows arrive; Spark's state holds request ids only."""
    lines = read_stream(spark, stream_source, max_files)
    seen = F.when(F.col("kind") == "end", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    facts = lines.select("request_id", F.explode(seen).alias("is_end")).dropDuplicates(["request_id", "is_end"])
    run_until_caught_up(facts, completeness_writer(spark, plans, out), checkpoint)


def read_completeness(spark: SparkSession, plans: DataFrame, out: str) -> DataFrame:
    """Completeness of every planned run by the latest counts."""
    counts = spark.read.schema(f"{COUNT_SCHEMA}, batch_id bigint").parquet(f"{out}/counts")
    latest = counts.groupBy("run_name").agg(*[F.max(c).alias(c) for c in ("recorded", "finished", "warmups")])
    return comp.completeness_of(plans, latest)
