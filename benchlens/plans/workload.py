"""Planning jobs: prompt catalogues and sweeps to the request workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchlens.operators import completeness as comp
from benchlens.operators import workload as wl
from benchlens.session import fresh_dir, shuffle_partitions
from benchlens.sources.tables import Tables


def load_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Every prompt with its category rank, in catalogue order."""
    return wl.load_prompts(Tables(spark, root).prompt_sets)


def number_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Prompts of every (catalogue, category) pair numbered from 1."""
    return wl.number_prompts(Tables(spark, root).prompt_sets)


def sweep_grid(spark: SparkSession, root: str) -> DataFrame:
    """Runs of every sweep."""
    return wl.sweep_grid(Tables(spark, root).sweep_specs)


def numbered_prompts(prompt_sets: DataFrame) -> DataFrame:
    """Per-category numbering plus whole-catalogue numbering (for ``__all__`` runs)."""
    return wl.number_prompts(prompt_sets).unionByName(wl.number_prompts(prompt_sets, length=wl.ALL_CATEGORIES))


def planned_requests(spark: SparkSession, root: str, check: bool = True) -> DataFrame:
    """Request workload of every sweep; ``check`` raises on a run naming an unknown category."""
    t = Tables(spark, root)
    runs = wl.sweep_grid(t.sweep_specs)
    numbered = numbered_prompts(t.prompt_sets)
    if check:
        faulty = wl.runs_missing_category(runs, numbered)
        examples = faulty.limit(5).collect()
        if examples:
            names = ", ".join(r["run_name"] for r in examples)
            raise ValueError(f"{faulty.count()} runs name a prompt category absent from their catalogue, such as {names}")
    return wl.expand_requests(runs, numbered, shuffle_partitions(spark))


def workload_plans(spark: SparkSession, root: str) -> DataFrame:
    """One row per planned run with its tags and prompt count (see ``run_plans``)."""
    t = Tables(spark, root)
    return wl.run_plans(wl.sweep_grid(t.sweep_specs), numbered_prompts(t.prompt_sets))


def workload_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Prompt text per (run, prompt id)."""
    t = Tables(spark, root)
    return wl.run_prompts(wl.sweep_grid(t.sweep_specs), numbered_prompts(t.prompt_sets))


def expand_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request rows with JSON bodies for every run of every sweep."""
    return planned_requests(spark, root, check=False)


def plan_workload(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole planning job: writes the run table and the request table, returns the requests.

    Fails, writing nothing, when a run names a category its catalogue lacks.
    """
    requests = planned_requests(spark, root, check=True)
    out = out_dir or fresh_dir(spark, "workload")
    wl.sweep_grid(Tables(spark, root).sweep_specs).write.parquet(f"{out}/runs")
    requests.write.parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def missing_requests(spark: SparkSession, root: str) -> DataFrame:
    """Planned requests that never reached the stream log."""
    ids = wl.expand_ids(workload_plans(spark, root), shuffle_partitions(spark))
    return comp.missing_requests(ids, Tables(spark, root).token_stream)


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Planned, recorded and finished request counts per planned run."""
    stream = Tables(spark, root).token_stream
    return comp.run_completeness(workload_plans(spark, root), comp.recorded_requests(stream))


def run_completeness(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Request counts per planned run, written as ``runs``; those to submit again are listed in ``resubmit``."""
    out = out_dir or fresh_dir(spark, "completeness")
    request_counts(spark, root).write.parquet(f"{out}/runs")
    runs = spark.read.parquet(f"{out}/runs")
    runs.where("NOT complete").select("run_name").write.parquet(f"{out}/resubmit")
    return runs


def warmup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Warm-up calls found per recorded run versus the number expected."""
    t = Tables(spark, root)
    return comp.warmup_requests(wl.sweep_grid(t.sweep_specs), comp.recorded_requests(t.token_stream))
