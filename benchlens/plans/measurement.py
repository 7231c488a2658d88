"""Measurement jobs: recorded streams, node logs and memory snapshots to result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.operators import reports as rp
from benchlens.operators import stream as st
from benchlens.operators import telemetry as tm
from benchlens.operators import workload as wl
from benchlens.plans.workload import workload_plans, workload_prompts
from benchlens.session import fresh_dir, reliable_checkpoint, shuffle_partitions
from benchlens.sinks import writers as wr
from benchlens.sources.tables import Tables

MEASURED_COLUMNS = ["run_name", "request_id"] + [name for name, _ in wr.RESULT_FILE_COLUMNS]


def decode_stream_lines(spark: SparkSession, root: str) -> DataFrame:
    return st.decode_stream_lines(Tables(spark, root).token_stream)


def fold_responses(spark: SparkSession, root: str) -> DataFrame:
    return st.fold_responses(Tables(spark, root).token_stream)


def request_latency(spark: SparkSession, root: str) -> DataFrame:
    return st.request_latency(st.fold_responses(Tables(spark, root).token_stream))


def server_metrics(spark: SparkSession, root: str) -> DataFrame:
    return st.server_metrics(st.fold_responses(Tables(spark, root).token_stream))


def request_metrics(spark: SparkSession, root: str) -> DataFrame:
    return st.request_metrics(Tables(spark, root).token_stream)


def request_throughput_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Requests finished and tokens generated per run and minute."""
    return st.throughput_timeline(st.fold_responses(Tables(spark, root).token_stream))


def malformed_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of faulty requests: writes them as ``requests`` and their raw stream rows as ``rows``."""
    stream = Tables(spark, root).token_stream
    out = out_dir or fresh_dir(spark, "quarantine")
    st.malformed_requests(stream).write.parquet(f"{out}/requests")
    found = spark.read.parquet(f"{out}/requests")
    faulty = found.select(F.col("request_id").alias("faulty_id"))
    stream.join(faulty, F.col("request_id").eqNullSafe(F.col("faulty_id")), "left_semi").write.parquet(f"{out}/rows")
    return found


def decode_node_samples(spark: SparkSession, root: str) -> DataFrame:
    return tm.decode_node_samples(Tables(spark, root).node_readings)


def _spans_and_samples(spark: SparkSession, root: str):
    t = Tables(spark, root)
    spans = tm.request_spans(st.fold_responses(t.token_stream))
    return spans, tm.decode_node_samples(t.node_readings)


def samples_in_request(spark: SparkSession, root: str) -> DataFrame:
    """Readings by request; the spans are stored, as they are read twice."""
    spans, samples = _spans_and_samples(spark, root)
    return tm.samples_in_request(reliable_checkpoint(spans), samples)


def node_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage per request and node; the decoded readings are stored, as they are read twice."""
    spans, samples = _spans_and_samples(spark, root)
    return tm.node_usage(spans, reliable_checkpoint(samples))


def node_usage_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Node CPU and traffic while requests are in flight versus idle, per run and node."""
    t = Tables(spark, root)
    return tm.node_usage_by_phase(tm.request_spans(st.fold_responses(t.token_stream)), tm.decode_node_counters(t.node_readings))


def pack_node_usage(spark: SparkSession, root: str) -> DataFrame:
    return tm.pack_node_usage(node_usage(spark, root))


def decode_memory_samples(spark: SparkSession, root: str) -> DataFrame:
    return tm.decode_memory_samples(Tables(spark, root).memory_status)


def read_memory_samples(spark: SparkSession, root: str) -> DataFrame:
    return tm.read_memory_samples(tm.decode_memory_samples(Tables(spark, root).memory_status))


def peak_memory(spark: SparkSession, root: str) -> DataFrame:
    return tm.peak_memory(tm.decode_memory_samples(Tables(spark, root).memory_status))


def tag_measurements(spark: SparkSession, root: str) -> DataFrame:
    metrics = st.request_metrics(Tables(spark, root).token_stream)
    return wl.tag_measurements(metrics, workload_plans(spark, root))


def attach_peak_memory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tagged = wl.tag_measurements(st.request_metrics(t.token_stream), workload_plans(spark, root))
    return tm.attach_peak_memory(tagged, tm.peak_memory(tm.decode_memory_samples(t.memory_status)))


def measure(t: Tables, plans: DataFrame, keep_text: bool = False, folded: DataFrame | None = None, memory: DataFrame | None = None) -> DataFrame:
    """The 27-column result row of every measured request, built lazily.

    One shuffle folds the stream by request; the fold is checkpointed once
    and feeds the metrics, the request spans that pick node readings, and the
    per-request node lists, so the stream table is scanned once. A caller
    that needs the fold for other outputs passes it as ``folded``, and the
    decoded memory series as ``memory``.
    Workload tags come from the run plans (one row per run) by parsing each
    request id; run peaks (one row per run) join on ``run_name``.
    """
    if folded is None:
        folded = st.fold_responses(t.token_stream)
        if not keep_text:
            folded = folded.withColumn("text", F.lit(None).cast("string"))
        # The fold needs many tasks; its rows are few, and each of their readers would start as many again.
        folded = reliable_checkpoint(folded).coalesce(shuffle_partitions(folded.sparkSession))
    metrics = st.request_metrics_from_fold(folded)
    tagged = wl.tag_measurements(metrics, plans, keep=tuple(c for c in metrics.columns if c not in ("run_name", "request_id")))
    usage = tm.node_usage(tm.request_spans(folded), reliable_checkpoint(tm.decode_node_samples(t.node_readings)))
    nodes = tm.pack_request_nodes(folded, tm.run_nodes(t.node_readings), usage)
    peaks = tm.peak_memory(tm.decode_memory_samples(t.memory_status) if memory is None else memory)
    rows = result_rows(tagged, nodes, peaks)
    return rows.select(*MEASURED_COLUMNS, *(["text"] if keep_text else []))


def result_rows(tagged: DataFrame, nodes: DataFrame, peaks: DataFrame) -> DataFrame:
    """Tagged requests with their node lists and their run's peak memory (NULL on several nodes, 0.0 without samples)."""
    peak = F.when(F.col("n") > 1, F.lit(None).cast("double")).otherwise(F.coalesce(F.col("peak_memory_mb"), F.lit(0.0)))
    return tagged.join(peaks, "run_name", "left").join(nodes, "request_id").withColumn("peak_memory_mb", peak)


def measured_rows(spark: SparkSession, root: str) -> DataFrame:
    return measure(Tables(spark, root), workload_plans(spark, root))


def run_measure_job(spark: SparkSession, root: str, out_dir: str | None = None) -> dict:
    """Whole measure job with all its outputs under ``out_dir`` (a fresh folder by default).

    Writes per-run results, summaries, responses and memory series, and the
    list of excluded malformed requests. The measured rows are staged once as
    Parquet so every output reads the same rows without recomputation, and the
    memory snapshots, long texts of which a number is needed, are searched once.
    Returns the output paths.
    """
    t = Tables(spark, root)
    out = out_dir or fresh_dir(spark, "measure")
    folded = reliable_checkpoint(st.fold_responses(t.token_stream))
    memory = reliable_checkpoint(tm.decode_memory_samples(t.memory_status))
    measure(t, workload_plans(spark, root), keep_text=True, folded=folded, memory=memory).write.parquet(f"{out}/measured")
    staged = spark.read.parquet(f"{out}/measured")
    wr.write_results(staged, f"{out}/results")
    wr.write_summary(rp.summarize(staged), f"{out}/summary")
    responses = staged.join(workload_prompts(spark, root), ["run_name", "prompt_id"]).select(
        "run_name", "request_id", "trial", "prompt_id", "concurrency", "prompt", F.col("text").alias("response")
    )
    wr.write_responses(responses, f"{out}/responses")
    wr.write_memory_samples(memory, f"{out}/memory")
    excluded = folded.where(F.col("malformed_chunks") > 0)
    excluded.select("run_name", "request_id", "malformed_chunks").write.parquet(f"{out}/excluded")
    return {name: f"{out}/{name}" for name in ("measured", "results", "summary", "responses", "memory", "excluded")}


def measure_runs(spark: SparkSession, root: str) -> DataFrame:
    """Whole measure job; returns the staged 27-column rows after writing every output."""
    paths = run_measure_job(spark, root)
    return spark.read.parquet(paths["measured"]).select(*MEASURED_COLUMNS)


def summarize(spark: SparkSession, root: str) -> DataFrame:
    return rp.summarize(measured_rows(spark, root))


def measure_and_summarize(spark: SparkSession, root: str) -> DataFrame:
    """Measure job followed by per-run summaries, written per run and read back."""
    paths = run_measure_job(spark, root)
    like = rp.summarize(spark.read.parquet(paths["measured"]))
    return wr.read_summary_folders(spark, paths["summary"], like)


def write_results(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "results")
    wr.write_results(measured_rows(spark, root), out)
    return wr.read_results_folders(spark, out)


def write_summary(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "summary")
    summary = rp.summarize(measured_rows(spark, root))
    wr.write_summary(summary, out)
    return wr.read_summary_folders(spark, out, summary)


def write_responses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    metrics = st.request_metrics(t.token_stream)
    tagged = wl.tag_measurements(metrics, workload_plans(spark, root), keep=("text",))
    rows = tagged.withColumnRenamed("text", "response").join(workload_prompts(spark, root), ["run_name", "prompt_id"])
    out = fresh_dir(spark, "responses")
    wr.write_responses(rows, out)
    return wr.read_response_folders(spark, out)


def write_memory_samples(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "memory")
    wr.write_memory_samples(tm.decode_memory_samples(Tables(spark, root).memory_status), out)
    return wr.read_memory_folders(spark, out)
