"""Jobs over a whole campaign: from recorded logs to reports, and comparisons between engines and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchlens.operators import combine as cb
from benchlens.operators import compare as cp
from benchlens.operators import reports as rp
from benchlens.operators import request_memory as rm
from benchlens.operators import serving as sv
from benchlens.operators import stream as st
from benchlens.operators import workload as wl
from benchlens.plans.combining import combine_folder, combined, results_suffixed, stored
from benchlens.plans.measurement import measured_rows
from benchlens.plans.workload import workload_plans
from benchlens.session import fresh_dir, reliable_checkpoint
from benchlens.sinks import writers as wr
from benchlens.sources import files
from benchlens.sources.tables import Tables


def campaign_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Measure the recorded runs, write and combine their results files, and report from the combined file.

    Under ``out_dir`` lie ``results`` (a results file for each run), ``combined``
    (one CSV), ``skipped`` (run folders that combining left out, with the reason)
    and ``figures``, which are returned.
    """
    out = out_dir or fresh_dir(spark, "campaign")
    wr.write_results_root(measured_rows(spark, root), f"{out}/results")
    listing = files.run_listing(spark, f"{out}/results")
    cb.audit_runs(cb.discover_runs(listing), True).write.parquet(f"{out}/skipped")
    wr.write_combined(stored(spark, combine_folder(spark, f"{out}/results", listing=listing), f"{out}/rows"), f"{out}/combined")
    results = reliable_checkpoint(rp.read_results(files.read_combined(spark, f"{out}/combined")))
    labelled = rp.label_models(results).select(*rp.SLOWDOWN_COLUMNS)
    slowdown = rp.request_slowdown(labelled, reliable_checkpoint(rp.baseline_throughput(labelled)))
    rp.report_figures(rp.concurrency_slowdown(slowdown), results).write.parquet(f"{out}/figures")
    return spark.read.parquet(f"{out}/figures")


def read_combined_file(spark: SparkSession, root: str) -> DataFrame:
    """The combined table as it comes back from its CSV file."""
    out = fresh_dir(spark, "combined-file")
    wr.write_combined(stored(spark, combined(spark, root, True, True), f"{out}/rows"), f"{out}/combined")
    return files.read_combined_file(spark, f"{out}/combined")


def compare_engines(spark: SparkSession, root: str) -> DataFrame:
    """Latency and memory of the optimised engine against the plain one, per configuration of the earlier results."""
    return cp.compare_engines(results_suffixed(spark, root))


def compare_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Latencies of the recorded runs against the earlier results, per model family and configuration."""
    return cp.compare_campaigns(rp.label_models(results_suffixed(spark, root)), rp.label_models(measured_rows(spark, root)))


def serving_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Tokens a second that each run's server delivered while it was busy."""
    return sv.serving_throughput(st.fold_responses(Tables(spark, root).token_stream))


def inter_token_latency(spark: SparkSession, root: str) -> DataFrame:
    """Pauses between successive tokens of each run."""
    return sv.inter_token_latency(st.decode_stream_lines(Tables(spark, root).token_stream))


def measured_requests(spark: SparkSession, root: str, plans: DataFrame, *columns: str) -> DataFrame:
    """Planned, well-formed requests with their tags and the given columns of their fold or metrics."""
    metrics = st.request_metrics_from_fold(st.fold_responses(Tables(spark, root).token_stream), keep=("start_ts", "end_ts"))
    return wl.tag_measurements(metrics, plans, keep=columns)


def best_configurations(spark: SparkSession, root: str) -> DataFrame:
    """Shortlist for deployment: the measured configurations that no other beats."""
    plans = workload_plans(spark, root)
    requests = measured_requests(spark, root, plans, "ttft_ms", "tokens_predicted", "predicted_per_token_ms")
    return cp.best_configurations(requests.join(plans.select("run_name", "t"), "run_name"))


def request_memory(spark: SparkSession, root: str) -> DataFrame:
    """Memory at the start of each single-node request and its peak while the request runs."""
    requests = measured_requests(spark, root, workload_plans(spark, root), "start_ts", "end_ts")
    timed = reliable_checkpoint(requests.where("n = 1 and start_ts is not null and end_ts is not null").select("run_name", "request_id", "start_ts", "end_ts"))
    return rm.request_memory(timed, reliable_checkpoint(rm.memory_snapshots(Tables(spark, root).memory_status)))
