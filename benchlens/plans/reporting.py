"""Report jobs: the numbers behind the slowdown, latency, node-scaling and memory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.functions.labels import ENGINES, LENGTHS
from benchlens.operators import reports as rp
from benchlens.plans.combining import results_concurrency, results_standard
from benchlens.session import fresh_dir, reliable_checkpoint


def label_models(spark: SparkSession, root: str) -> DataFrame:
    return rp.label_models(results_standard(spark, root)).select("run_dir", "line_no", "model", "model_clean")


def label_dimensions(spark: SparkSession, root: str) -> DataFrame:
    dims = rp.label_dimensions(rp.label_models(results_standard(spark, root)))
    return dims.select("run_dir", "line_no", "prompt_label", "group", "engine_clean")


def slice_results(spark: SparkSession, root: str) -> DataFrame:
    """The long-prompt cohort of the node-scaling chart."""
    return rp.slice_results(
        results_standard(spark, root), ["run_dir", "line_no", "model", "engine", "prompt_length", "n", "ttft_ms"],
        prompt_length="long",
    )


def _labelled_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return rp.label_models(results_concurrency(spark, root)).select(*rp.SLOWDOWN_COLUMNS)


def baseline_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Family baselines; the labelled rows are checkpointed because the median reads them twice."""
    return rp.baseline_throughput(reliable_checkpoint(_labelled_concurrency(spark, root)))


def approx_baseline_throughput(spark: SparkSession, root: str) -> DataFrame:
    return rp.approx_baseline_throughput(_labelled_concurrency(spark, root))


def request_slowdown(spark: SparkSession, root: str) -> DataFrame:
    """Slowdown of every loaded request against its family's baseline.

    The labelled results feed both the baseline median (which also samples
    them for its range partitioning) and the loaded rows, so they are
    checkpointed once instead of recombined from the results files three times.
    """
    labelled = reliable_checkpoint(_labelled_concurrency(spark, root))
    return rp.request_slowdown(labelled, reliable_checkpoint(rp.baseline_throughput(labelled)))


def concurrency_slowdown(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: mean per-request slowdown by family, concurrency and engine."""
    return rp.concurrency_slowdown(request_slowdown(spark, root))


def concurrency_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean slowdowns, written as ``slowdown`` with a ``matrix_<engine>`` each and the chart's bound, ``max_slowdown``."""
    out = out_dir or fresh_dir(spark, "concurrency-report")
    concurrency_slowdown(spark, root).write.parquet(f"{out}/slowdown")
    means = spark.read.parquet(f"{out}/slowdown")
    for engine in ENGINES:
        rp.slowdown_matrix(means, engine).write.parquet(f"{out}/matrix_{engine}")
    slowdown = F.col("avg_slowdown")
    means.agg(F.max(F.when(~F.isnan(slowdown), slowdown)).alias("max_slowdown")).write.parquet(f"{out}/max_slowdown")
    return means.select("model_clean", F.col("concurrency").cast("int").alias("concurrency"), "engine", "avg_slowdown")


def slowdown_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Both engines' family x concurrency matrices, stacked."""
    means = concurrency_slowdown(spark, root)
    vanilla, turbo = (rp.slowdown_matrix(means, e) for e in ENGINES)
    return vanilla.unionByName(turbo)


def ttft_by_nodes(spark: SparkSession, root: str) -> DataFrame:
    return rp.ttft_by_nodes(results_standard(spark, root))


def ttft_matrix(spark: SparkSession, root: str) -> DataFrame:
    return rp.ttft_matrix(rp.ttft_by_nodes(results_standard(spark, root)))


def node_scaling_report(spark: SparkSession, root: str) -> DataFrame:
    m = ttft_matrix(spark, root)
    return m.withColumn("n", F.col("n").cast("int"))


def latency_by_group(spark: SparkSession, root: str) -> DataFrame:
    return rp.latency_by_group(rp.label_dimensions(rp.label_models(results_standard(spark, root))))


def latency_report(spark: SparkSession, root: str) -> DataFrame:
    return latency_by_group(spark, root)


def memory_by_length(spark: SparkSession, root: str, model: str = rp.DEFAULT_MEMORY_MODEL) -> DataFrame:
    return rp.memory_by_length(results_standard(spark, root), model)


def memory_report(spark: SparkSession, root: str) -> DataFrame:
    return memory_by_length(spark, root)


def report_extents(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_extents(concurrency_slowdown(spark, root), results_standard(spark, root))


def order_by_domain(spark: SparkSession, root: str) -> DataFrame:
    ordered = rp.order_by_domain(results_standard(spark, root), "prompt_length", LENGTHS)
    return ordered.select("run_dir", "line_no", "prompt_length", "rank")
