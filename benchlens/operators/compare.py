"""Configurations compared: two engines or two campaigns side by side, and the ones that no other beats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlens.functions.labels import ENGINES


def compare_sides(rows: DataFrame, keys: list[str], sides: list[str], metrics: dict[str, str]) -> DataFrame:
    """Per combination of ``keys``: requests and mean metrics of both sides, and the second side's means over the first's.

    ``rows`` has a column ``side``, and ``metrics`` maps short names to columns.
    Rows with a null or empty key are left out. A mean is NULL without values, a
    ratio also where the first side's mean is 0.
    """
    named = F.lit(True)
    for key in keys:
        named = named & F.coalesce(F.col(key).cast("string") != "", F.lit(False))
    means = {(side, name): f"{side}_{name}" for name in metrics for side in sides}
    compared = rows.where(named & F.col("side").isin(sides)).groupBy(*keys).agg(
        *[F.count(F.when(F.col("side") == side, F.lit(1))).alias(f"{side}_requests") for side in sides],
        *[F.avg(F.when(F.col("side") == side, F.col(metrics[name]))).alias(alias) for (side, name), alias in means.items()],
    )

    def ratio(name: str):
        first, second = (F.col(means[side, name]) for side in sides)
        return F.when(first != 0, second / first).alias(f"{name.split('_')[0]}_ratio")

    return compared.select("*", *map(ratio, metrics))


def compare_engines(results: DataFrame) -> DataFrame:
    """Latency and memory of the optimised engine against the plain one."""
    metrics = {"ttft_ms": "ttft_ms", "tpot_ms": "predicted_per_token_ms", "memory_mb": "peak_memory_mb"}
    return compare_sides(results.withColumn("side", F.col("engine")), ["model", "n", "t", "prompt_length", "concurrency"], ENGINES, metrics)


def compare_campaigns(old: DataFrame, new: DataFrame) -> DataFrame:
    """Latencies of new results against earlier ones, per model family; both sides need ``model_clean``."""
    keys = ["model_clean", "engine", "prompt_length", "n", "concurrency"]
    metrics = {"ttft_ms": "ttft_ms", "tpot_ms": "predicted_per_token_ms"}
    kinds = {"n": "long", "concurrency": "long"}
    sides = [df.select(F.lit(side).alias("side"), *[F.col(c).cast(kinds.get(c, "string")).alias(c) for c in keys], *metrics.values()) for side, df in (("old", old), ("new", new))]
    return compare_sides(sides[0].unionByName(sides[1]), keys, ["old", "new"], metrics)


#: Means that differ by less than this share of their size are equal.
EQUAL_MEANS = 1e-9


def best_configurations(measured: DataFrame) -> DataFrame:
    """Per model and prompt length, the configurations that no other beats.

    ``measured`` has a row for each request with ``t``, the threads of its run. One
    configuration beats another if it is no worse in cores (``n * t``), mean time to
    first token, mean time per token and requests served at once, and better
    in at least one. Requests without tokens or latencies are left out, as failed
    ones would look fast. There are only as many configurations as a campaign tries.
    """
    counted = measured.where("ttft_ms != 0 and tokens_predicted != 0 and predicted_per_token_ms != 0")
    tried = counted.groupBy("model", "prompt_length", "engine", "n", "t", "concurrency").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("ttft_ms").alias("ttft_ms"), F.avg("predicted_per_token_ms").alias("tpot_ms")
    ).withColumn("cores", F.col("n").cast("long") * F.col("t"))
    a, b = tried.alias("a"), tried.alias("b")

    def less(metric: str, left: str, right: str):
        x, y = F.col(f"{left}.{metric}"), F.col(f"{right}.{metric}")
        return (y - x) >= EQUAL_MEANS * F.greatest(F.abs(x), F.abs(y)) if metric.endswith("_ms") else x < y

    lower, higher = ["cores", "ttft_ms", "tpot_ms"], "concurrency"
    same = (F.col("a.model") == F.col("b.model")) & (F.col("a.prompt_length") == F.col("b.prompt_length"))
    no_worse, better = ~less(higher, "b", "a"), less(higher, "a", "b")
    for metric in lower:
        no_worse, better = no_worse & ~less(metric, "a", "b"), better | less(metric, "b", "a")
    return a.join(b, same & no_worse & better, "left_anti").select(
        "model", "prompt_length", "engine", "n", "t", "concurrency", "cores", "requests", "ttft_ms", "tpot_ms"
    )
