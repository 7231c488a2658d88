"""Typed combined results and the numbers behind each benchmark report.

Reports read the combined results table: one row per request of every run.
Means skip NULLs; NaN is turned into NULL when the table is read, so it never
poisons an aggregate. Grouping keys are filtered for NULL explicitly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlens.functions.labels import (
    ENGINES,
    FAMILIES,
    LENGTH_LABELS,
    LENGTHS,
    capitalise,
    domain_rank,
    model_family,
    prompt_label,
)
from benchlens.functions.numeric import nan_to_null, round_half_even
from benchlens.operators.quantiles import exact_median
from benchlens.session import shuffle_partitions

INTEGER_COLUMNS = [
    "t", "trial", "prompt_id", "concurrency", "n", "ttft_ms", "client_decode_ms",
    "tokens_predicted", "tokens_evaluated", "tokens_cached", "wall_ms",
]
FLOAT_COLUMNS = [
    "prompt_ms", "prompt_per_token_ms", "prompt_per_second", "predicted_ms",
    "predicted_per_token_ms", "predicted_per_second", "peak_memory_mb",
]
RESULT_COLUMNS = [
    "run_group", "t", "trial", "prompt_id", "concurrency", "n", "model", "engine", "prompt_length",
    "ttft_ms", "client_decode_ms", "tokens_predicted", "tokens_evaluated", "tokens_cached", "stop_type",
    "truncated", "prompt_ms", "prompt_per_token_ms", "prompt_per_second", "predicted_ms",
    "predicted_per_token_ms", "predicted_per_second", "wall_ms", "nodes_cpu_pct", "nodes_net_rx_kb",
    "nodes_net_tx_kb", "peak_memory_mb",
]

# The twelve per-request metrics that summaries average.
SUMMARY_METRICS = [
    "ttft_ms", "client_decode_ms", "tokens_predicted", "tokens_evaluated", "tokens_cached",
    "prompt_ms", "prompt_per_token_ms", "prompt_per_second", "predicted_ms",
    "predicted_per_token_ms", "predicted_per_second", "wall_ms",
]

# Memory report default model file.
DEFAULT_MEMORY_MODEL = "Lumen-Llama-8B-Instruct-Q4_K_M"
# Concurrency levels shown in slowdown matrices.
SLOWDOWN_LEVELS = [2, 4, 8, 16]


def read_results(combined_rows: DataFrame) -> DataFrame:
    """Typed view of combined rows ``(run_dir, line_no, values)``.

    Integers become longs and decimals doubles by column name; empty, ``N/A``,
    NaN and unparsable cells become NULL; ``True``/``False`` become booleans;
    absent columns are NULL.
    """
    v = F.col("values")
    cols = []
    for c in RESULT_COLUMNS:
        cell = v[c]
        if c in INTEGER_COLUMNS:
            cols.append(cell.try_cast("bigint").alias(c))
        elif c in FLOAT_COLUMNS:
            cols.append(nan_to_null(cell.try_cast("double")).alias(c))
        elif c == "truncated":
            cols.append(F.when(cell == "True", F.lit(True)).when(cell == "False", F.lit(False)).alias(c))
        else:
            cols.append(cell.alias(c))
    return combined_rows.select("run_dir", "line_no", *cols)


def label_models(results: DataFrame) -> DataFrame:
    """Adds ``model_clean``, the model family by ordered substring rules."""
    return results.withColumn("model_clean", model_family(F.col("model")))


def label_dimensions(labelled: DataFrame) -> DataFrame:
    """Adds ``prompt_label``, ``group`` (family and length) and ``engine_clean``."""
    label = prompt_label(F.col("prompt_length"))
    return labelled.withColumn("prompt_label", label).withColumn(
        "group", F.concat(F.col("model_clean"), F.lit(" - "), F.col("prompt_label"))
    ).withColumn("engine_clean", capitalise(F.col("engine")))


def slice_results(results: DataFrame, columns: list, **equals) -> DataFrame:
    """Rows where every ``column == value`` holds (NULL never equals), projected."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return results.where(cond).select(*columns)


def drop_unmeasured_memory(combined_rows: DataFrame) -> DataFrame:
    """Rows whose peak memory cell is a number (0.0 included)."""
    peak = nan_to_null(F.col("values")["peak_memory_mb"].try_cast("double"))
    return combined_rows.select("run_dir", "line_no", peak.alias("peak_memory_mb")).where(
        F.col("peak_memory_mb").isNotNull()
    )


def baseline_throughput(labelled: DataFrame) -> DataFrame:
    """Exact median decode throughput at concurrency 1 per family and engine.

    A few families hold most rows, so the median is taken by
    :func:`~benchlens.operators.quantiles.exact_median`, which ranks the
    distinct values over range partitions instead of merging a family's
    values in one task.
    """
    base = labelled.where(
        (F.col("concurrency") == 1)
        & F.col("model_clean").isNotNull()
        & F.col("engine").isNotNull()
        & F.col("predicted_per_second").isNotNull()
    )
    partitions = shuffle_partitions(labelled.sparkSession)
    return exact_median(base, ["model_clean", "engine"], "predicted_per_second", "baseline_tps", partitions)


def approx_baseline_throughput(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median throughput (bounded-memory sketch) per family and engine."""
    base = labelled.where(
        (F.col("concurrency") == 1)
        & F.col("model_clean").isNotNull()
        & F.col("engine").isNotNull()
        & F.col("predicted_per_second").isNotNull()
    )
    return base.groupBy("model_clean", "engine").agg(
        F.percentile_approx("predicted_per_second", 0.5, accuracy).alias("baseline_tps")
    )


#: Columns of labelled results that the slowdown needs.
SLOWDOWN_COLUMNS = ["run_dir", "line_no", "model_clean", "engine", "concurrency", "predicted_per_second"]
#: Most baselines that are sent to every task.
BROADCAST_BASELINES = 100_000


def request_slowdown(labelled: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per request at concurrency other than 1: baseline throughput over its own.

    A few families hold most requests. Their rows stay where they are as long as
    the baselines, one for each family and engine, are few enough to be sent to
    every task; ``baseline`` should be stored, as its rows are counted first.
    """
    loaded = labelled.where(F.coalesce(F.col("concurrency") != 1, F.lit(False)))
    if baseline.limit(BROADCAST_BASELINES + 1).count() <= BROADCAST_BASELINES:
        baseline = F.broadcast(baseline)
    joined = loaded.join(baseline, ["model_clean", "engine"], "left")
    b, tps = F.col("baseline_tps"), F.col("predicted_per_second")
    slowdown = (
        F.when(b.isNull() | tps.isNull(), F.lit(None).cast("double"))
        .when((tps == 0) & (b > 0), F.lit(float("inf")))
        .when((tps == 0) & (b < 0), F.lit(float("-inf")))
        .when((tps == 0) & (b == 0), F.lit(float("nan")))
        .otherwise(b / tps)
    )
    return joined.select("run_dir", "line_no", "model_clean", "engine", "concurrency", "baseline_tps", slowdown.alias("slowdown"))


def concurrency_slowdown(slowdown: DataFrame) -> DataFrame:
    """Mean of per-request slowdowns per family, concurrency and engine (NaN skipped)."""
    keys = ["model_clean", "concurrency", "engine"]
    s = F.col("slowdown")
    valid = slowdown.where(F.col("model_clean").isNotNull() & F.col("concurrency").isNotNull() & F.col("engine").isNotNull())
    return valid.groupBy(*keys).agg(F.avg(F.when(~F.isnan(s), s)).alias("avg_slowdown"))


def slowdown_matrix(slowdown_means: DataFrame, engine: str, levels: list = SLOWDOWN_LEVELS) -> DataFrame:
    """Family x concurrency matrix of mean slowdown for one engine; absent cells NULL."""
    rows = slowdown_means.where(F.col("engine") == engine)
    return rows.groupBy("model_clean").agg(
        *[F.max(F.when(F.col("concurrency") == lvl, F.col("avg_slowdown"))).alias(f"c{lvl}") for lvl in levels]
    ).select(F.lit(engine).alias("engine"), "model_clean", *[f"c{lvl}" for lvl in levels])


def ttft_by_nodes(results: DataFrame, length: str = "long") -> DataFrame:
    """Mean time to first token per raw model, engine and node count for one length."""
    rows = results.where(
        (F.col("prompt_length") == length) & F.col("model").isNotNull() & F.col("engine").isNotNull() & F.col("n").isNotNull()
    )
    return rows.groupBy("model", "engine", "n").agg(F.avg("ttft_ms").alias("mean_ttft_ms"))


def _column_key(family: str, engine: str) -> str:
    return f"{family}_{engine}".lower().replace(".", "_")


# Node-scaling matrix columns: each family, Vanilla then Turboquant.
TTFT_MATRIX_COLUMNS = [(fam, eng) for fam in FAMILIES for eng in ("Vanilla", "Turboquant")]


def ttft_matrix(by_nodes: DataFrame) -> DataFrame:
    """Node count x (family, engine): unweighted mean of per-model means, whole ms."""
    labelled = by_nodes.select(
        "n", model_family(F.col("model")).alias("family"), capitalise(F.col("engine")).alias("engine_clean"), "mean_ttft_ms"
    )
    cells = [
        round_half_even(
            F.avg(F.when((F.col("family") == fam) & (F.col("engine_clean") == eng), F.col("mean_ttft_ms"))), 0
        ).alias(_column_key(fam, eng))
        for fam, eng in TTFT_MATRIX_COLUMNS
    ]
    return labelled.groupBy("n").agg(*cells)


LATENCY_GROUPS = [f"{fam} - {LENGTH_LABELS[length]}" for fam in FAMILIES for length in LENGTHS]


def latency_by_group(dims: DataFrame) -> DataFrame:
    """Mean TTFT and time per output token per listed family-and-length group and engine."""
    group_rank = domain_rank(F.col("group"), LATENCY_GROUPS)
    engine_rank = domain_rank(F.col("engine"), ENGINES)
    rows = dims.where(F.col("group").isin(LATENCY_GROUPS) & F.col("engine").isin(ENGINES))
    return rows.groupBy("group", "engine").agg(
        F.avg("ttft_ms").alias("mean_ttft_ms"), F.avg("predicted_per_token_ms").alias("mean_tpot_ms")
    ).select("group", "engine", group_rank.alias("group_rank"), engine_rank.alias("engine_rank"), "mean_ttft_ms", "mean_tpot_ms")


def memory_cohort(results: DataFrame, model: str = DEFAULT_MEMORY_MODEL) -> DataFrame:
    """Rows of one model at one node and concurrency 1 with a measured peak and a listed length."""
    return results.where(
        (F.col("model") == model)
        & (F.col("n") == 1)
        & (F.col("concurrency") == 1)
        & F.col("peak_memory_mb").isNotNull()
        & F.col("prompt_length").isin(LENGTHS)
    )


def memory_by_length(results: DataFrame, model: str = DEFAULT_MEMORY_MODEL) -> DataFrame:
    """Mean peak memory per prompt length and engine, weighted by request."""
    rows = memory_cohort(results, model).where(F.col("engine").isNotNull())
    return rows.groupBy("prompt_length", "engine").agg(F.avg("peak_memory_mb").alias("mean_peak_memory_mb")).select(
        "prompt_length", "engine", domain_rank(F.col("prompt_length"), LENGTHS).alias("length_rank"), "mean_peak_memory_mb"
    )


def memory_of_models(results: DataFrame) -> DataFrame:
    """:func:`memory_by_length` of every model in the results."""
    rows = memory_cohort(results, F.col("model")).where(F.col("engine").isNotNull())
    return rows.groupBy("model", "prompt_length", "engine").agg(F.avg("peak_memory_mb").alias("mean_peak_memory_mb"))


def report_figures(slowdown_means: DataFrame, results: DataFrame) -> DataFrame:
    """The figures of all reports as ``(report, model, engine, level, value)``.

    ``level`` is the concurrency of a slowdown, the prompt length of a latency or
    memory figure, and the node count in the node-scaling report.
    """
    latency = latency_by_group(label_dimensions(label_models(results)))
    family, length = F.regexp_extract("group", "^(.*) - ([^-]*)$", 1), F.regexp_extract("group", "^(.*) - ([^-]*)$", 2)
    cells = [F.struct(F.lit(fam).alias("model"), F.lit(eng.lower()).alias("engine"), F.col(_column_key(fam, eng)).alias("value")) for fam, eng in TTFT_MATRIX_COLUMNS]
    scaling = ttft_matrix(ttft_by_nodes(results)).select("n", F.inline(F.array(*cells))).where("value is not null")
    reports = {
        "slowdown": slowdown_means.select(F.col("model_clean").alias("model"), "engine", F.col("concurrency").alias("level"), F.col("avg_slowdown").alias("value")),
        "ttft": latency.select(family.alias("model"), "engine", length.alias("level"), F.col("mean_ttft_ms").alias("value")),
        "tpot": latency.select(family.alias("model"), "engine", length.alias("level"), F.col("mean_tpot_ms").alias("value")),
        "node_scaling": scaling.select("model", "engine", F.col("n").alias("level"), "value"),
        "memory": memory_of_models(results).select("model", "engine", F.col("prompt_length").alias("level"), F.col("mean_peak_memory_mb").alias("value")),
    }
    figures = [df.select(F.lit(name).alias("report"), "model", "engine", F.col("level").cast("string").alias("level"), "value") for name, df in reports.items()]
    return reduce(DataFrame.unionByName, figures)


def report_extents(slowdown_means: DataFrame, results: DataFrame, model: str = DEFAULT_MEMORY_MODEL) -> DataFrame:
    """Chart bounds: max mean slowdown, 1.1 x max TPOT, 1.15 x max cohort peak memory."""
    s = F.col("avg_slowdown")
    slow = slowdown_means.agg(F.max(F.when(~F.isnan(s), s)).alias("max_slowdown"))
    tpot = results.agg((F.max("predicted_per_token_ms") * 1.1).alias("tpot_bound"))
    memory = memory_cohort(results, model).agg((F.max("peak_memory_mb") * 1.15).alias("memory_bound"))
    return slow.crossJoin(tpot).crossJoin(memory)


def order_by_domain(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose value is listed, with its 1-based rank, sorted by rank."""
    rank = domain_rank(F.col(column), values)
    return df.withColumn("rank", rank).where(F.col("rank") > 0).orderBy("rank")


def _mean_and_std(metric: str):
    x = F.col(metric).cast("double")
    n = F.count(x)
    std = F.when(n >= 2, F.stddev_samp(x)).when(n == 1, F.lit(0.0))
    return round_half_even(F.avg(x), 2).alias(f"{metric}_mean"), round_half_even(std, 2).alias(f"{metric}_std")


SUMMARY_META = ["model", "engine", "prompt_length", "concurrency", "peak_memory_mb", "prompt_id"]


def summarize(measured: DataFrame) -> DataFrame:
    """Per run, prompt and concurrency: mean and sample deviation of the twelve metrics."""
    pairs = [_mean_and_std(m) for m in SUMMARY_METRICS]
    agg = measured.groupBy("run_name", "prompt_id", "concurrency").agg(
        F.min("model").alias("model"), F.min("engine").alias("engine"), F.min("prompt_length").alias("prompt_length"),
        F.min("peak_memory_mb").alias("peak_memory_mb"),
        *[p[0] for p in pairs], *[p[1] for p in pairs],
    )
    return agg.select(
        "run_name", *SUMMARY_META,
        *[f"{m}_mean" for m in SUMMARY_METRICS], *[f"{m}_std" for m in SUMMARY_METRICS],
    )


def summarize_combined(results: DataFrame) -> DataFrame:
    """Per run folder, prompt and concurrency of combined results, NULL keys grouped."""
    pairs = [_mean_and_std(m) for m in SUMMARY_METRICS]
    return results.groupBy("run_dir", "prompt_id", "concurrency").agg(
        F.count(F.lit(1)).alias("rows"), *[p[0] for p in pairs], *[p[1] for p in pairs]
    )
