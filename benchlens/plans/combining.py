"""Combine jobs: results files of many run folders into one table, and its upkeep."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.operators import combine as cb
from benchlens.operators import reports as rp
from benchlens.session import fresh_dir
from benchlens.sinks import writers as wr
from benchlens.sources import files
from benchlens.sources.tables import Tables


def discover_runs(spark: SparkSession, root: str) -> DataFrame:
    return cb.discover_runs(Tables(spark, root).run_listing)


def both_grammars(spark: SparkSession, root: str, view: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """A view of the run folders under the strict name grammar and under the one with ``__c<int>``, told apart by ``allow_suffix``."""
    runs = cb.discover_runs(Tables(spark, root).run_listing)
    strict, suffixed = (view(runs, allowed).select(F.lit(allowed).alias("allow_suffix"), "*") for allowed in (False, True))
    return strict.unionByName(suffixed)


def parse_run_names(spark: SparkSession, root: str) -> DataFrame:
    return both_grammars(spark, root, cb.parse_run_names)


def audit_runs(spark: SparkSession, root: str) -> DataFrame:
    return both_grammars(spark, root, cb.audit_runs)


def scan_run_results(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cb.scan_run_results(t.result_files, cb.discover_runs(t.run_listing))


def attach_run_metadata(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    runs = cb.discover_runs(t.run_listing)
    return cb.attach_run_metadata(cb.scan_run_results(t.result_files, runs), cb.parse_run_names(runs, True))


def combined(spark: SparkSession, root: str, allow_suffix: bool, backfill_memory: bool) -> cb.Combined:
    t = Tables(spark, root)
    return cb.combine_runs(t.run_listing, t.result_files, allow_suffix, backfill_memory)


def combine_runs_standard(spark: SparkSession, root: str) -> DataFrame:
    """Strict run names, peak memory backfilled with ``N/A``."""
    return combine_and_write(spark, root, allow_suffix=False, backfill_memory=True)


def combine_runs_suffixed(spark: SparkSession, root: str) -> DataFrame:
    """Run names may carry ``__c<int>``; peak memory backfilled."""
    return combine_and_write(spark, root, allow_suffix=True, backfill_memory=True)


def combine_runs_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Run names may carry ``__c<int>``; no peak memory backfill."""
    return combine_and_write(spark, root, allow_suffix=True, backfill_memory=False)


def combine_and_write(spark: SparkSession, root: str, allow_suffix: bool, backfill_memory: bool) -> DataFrame:
    """Run the combine job into a new folder and return the combined rows, which are stored there, too."""
    out = fresh_dir(spark, "combine")
    comb = stored(spark, combined(spark, root, allow_suffix, backfill_memory), f"{out}/rows")
    write_outputs(spark, root, comb, out, allow_suffix)
    return comb.rows


def stored(spark: SparkSession, comb: cb.Combined, path: str) -> cb.Combined:
    """The same combined rows, read from a table written once."""
    comb.rows.write.parquet(path)
    return cb.Combined(spark.read.schema(comb.rows.schema).parquet(path), comb.columns)


def write_outputs(spark: SparkSession, root: str, comb: cb.Combined, out_path: str, allow_suffix: bool) -> dict:
    """Write the combined CSV, its row count and the audit of skipped folders; return where they are."""
    rows = wr.write_combined(comb, f"{out_path}/combined")
    spark.range(1).select(F.lit(rows).cast("long").alias("rows_written")).write.parquet(f"{out_path}/count")
    cb.audit_runs(cb.discover_runs(Tables(spark, root).run_listing), allow_suffix).write.parquet(f"{out_path}/skipped")
    return {"rows_written": rows, "combined": f"{out_path}/combined", "skipped": f"{out_path}/skipped"}


def run_combine_job(spark: SparkSession, root: str, out_path: str, allow_suffix: bool = False,
                    backfill_memory: bool = True) -> dict:
    """Write the combined CSV and the audit of skipped folders; return the row count.

    Fails without writing when no accepted run has rows.
    """
    comb = stored(spark, combined(spark, root, allow_suffix, backfill_memory), fresh_dir(spark, "combine-rows"))
    return write_outputs(spark, root, comb, out_path, allow_suffix)


def combine_folder(spark: SparkSession, path: str, allow_suffix: bool = True, backfill_memory: bool = True, listing: DataFrame | None = None) -> cb.Combined:
    """Combine the results files of a folder of runs, read straight from disk; a caller that has listed the folder passes ``listing``."""
    return cb.combine_runs(files.run_listing(spark, path) if listing is None else listing, files.result_files(spark, path), allow_suffix, backfill_memory)


def write_combined(spark: SparkSession, root: str) -> DataFrame:
    """Combined table (suffixes allowed) written as one ordered CSV; returns its row count."""
    comb = stored(spark, combined(spark, root, True, True), fresh_dir(spark, "combine-rows"))
    rows = wr.write_combined(comb, fresh_dir(spark, "combined"))
    return spark.createDataFrame([(rows,)], "rows_written long")


def results_standard(spark: SparkSession, root: str) -> DataFrame:
    return rp.read_results(combined(spark, root, False, True).rows)


def results_suffixed(spark: SparkSession, root: str) -> DataFrame:
    return rp.read_results(combined(spark, root, True, True).rows)


def results_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return rp.read_results(combined(spark, root, True, False).rows)


def read_results(spark: SparkSession, root: str) -> DataFrame:
    return results_standard(spark, root)


def drop_unmeasured_memory(spark: SparkSession, root: str) -> DataFrame:
    return rp.drop_unmeasured_memory(combined(spark, root, False, True).rows)


def summarize_combined(spark: SparkSession, root: str) -> DataFrame:
    return rp.summarize_combined(results_suffixed(spark, root))
