"""Streaming memory series, running peak memory and node usage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.functions.numeric import round_half_even
from benchlens.operators import telemetry as tm
from benchlens.sinks.writers import CSV_DIALECT
from benchlens.streaming.requests import RequestLog, day_of, days_in, marker_times, part_of, read_stream, run_until_caught_up, together, write_days


def stream_memory_series(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Decode status snapshots as they arrive into per-run CSV series (exactly-once file sink)."""
    series = tm.decode_memory_samples(read_stream(spark, source, max_files))
    query = (
        series.writeStream.format("csv").options(**CSV_DIALECT).partitionBy("run_name")
        .option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def stream_peak_memory(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Running peak per run; each micro-batch writes the runs whose peak changed.

    The state is one running maximum per run. Values only grow, so the latest
    update of a run is its peak over every snapshot consumed.
    """
    series = tm.decode_memory_samples(read_stream(spark, source, max_files))
    running = series.groupBy("run_name").agg(F.max("vmrss_kb").alias("max_kb"))

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        peaks = updates.select(
            "run_name",
            round_half_even(F.greatest(F.col("max_kb").cast("double"), F.lit(0.0)) / 1024, 1).alias("peak_memory_mb"),
            F.lit(batch_id).alias("update_id"),
        )
        peaks.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        running.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def latest_peaks(spark: SparkSession, sink: str) -> DataFrame:
    """Current peak of every run: its latest update."""
    updates = spark.read.parquet(sink)
    return updates.groupBy("run_name").agg(F.max_by("peak_memory_mb", "update_id").alias("peak_memory_mb"))


READING_SCHEMA = "run_name string, node string, node_idx int, ts timestamp, cpu double, rx bigint, tx bigint, day bigint, batch_id bigint"
USAGE_SCHEMA = "request_id string, node string, node_idx int, cpu_pct double, rx_kb double, tx_kb double"


class ReadingLog:
    """Decoded node readings under ``root``, by day and micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def add(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Store the readings of a micro-batch and return them decoded."""
        write_days(tm.decode_node_samples(readings).withColumn("day", day_of(F.col("ts"))), batch_id, self.root)
        return self.spark.read.schema(READING_SCHEMA).parquet(self.root).where(F.col("batch_id") == batch_id)

    def usage(self, spans: DataFrame) -> DataFrame:
        """Node usage of requests over all readings so far."""
        days = days_in(spans.select(F.explode(F.sequence(day_of(F.col("start_ts")), day_of(F.col("end_ts")))).alias("day")))
        stored = self.spark.read.schema(READING_SCHEMA).parquet(self.root).where(F.col("day").isin(days))
        return tm.node_usage(spans, stored.drop("day", "batch_id"))


def changed_spans(log: RequestLog, new_readings: DataFrame, batch_id: int) -> DataFrame:
    """Spans of requests closed in this micro-batch, and of earlier ones to which it brings late readings."""
    spans = log.spans()
    earlier = spans.where(F.col("day").isin(days_in(new_readings)) & (F.col("batch_id") < batch_id))
    changed = spans.where(F.col("batch_id") == batch_id).unionByName(tm.spans_with_readings(earlier, new_readings))
    return changed.drop("day").where("start_ts is not null and end_ts is not null").dropDuplicates(["request_id"])


def node_usage_writer(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """Joins the streams ``lines`` and ``readings``; both sides are kept, so either may come first."""
    log, readings = RequestLog(spark, f"{out}/requests"), ReadingLog(spark, f"{out}/readings")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.add(part_of(batch, "lines"), batch_id)
        new = readings.add(part_of(batch, "readings"), batch_id)
        readings.usage(changed_spans(log, new, batch_id)).write.mode("overwrite").parquet(f"{out}/usage/batch_id={batch_id}")

    return write_batch


def stream_node_usage(spark: SparkSession, stream_source: str, readings_source: str, out: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Node usage of each request when it closes, and anew when late readings arrive, until both sources are read."""
    streams = together(lines=read_stream(spark, stream_source, max_files), readings=read_stream(spark, readings_source, max_files))
    run_until_caught_up(streams, node_usage_writer(spark, out), checkpoint)


def read_node_usage(spark: SparkSession, out: str) -> DataFrame:
    """The latest usage of every request and node, with that of open requests that have both markers."""
    written = spark.read.schema(f"{USAGE_SCHEMA}, batch_id bigint").parquet(f"{out}/usage")
    figures = F.max_by(F.struct("node_idx", "cpu_pct", "rx_kb", "tx_kb"), "batch_id").alias("u")
    latest = written.groupBy("request_id", "node").agg(figures).select("request_id", "node", "u.*")
    return latest.union(ReadingLog(spark, f"{out}/readings").usage(open_spans(RequestLog(spark, f"{out}/requests").open_rows())))


def open_spans(rows: DataFrame) -> DataFrame:
    """Spans of open requests whose two markers have arrived."""
    return rows.groupBy("request_id").agg(F.min("run_name").alias("run_name"), *marker_times()).where("start_ts is not null and end_ts is not null")
