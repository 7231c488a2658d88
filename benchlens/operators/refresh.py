"""Keep a stored combined results table equal to a full recombination, rewriting only what changed.

Layout under the table folder:

- ``rows/run_dir=<dir>/version=<v>/``: the combined rows of one run folder,
  one segment per version in which that folder changed;
- ``manifest/v=<n>/``: per run folder, its active segment version, a
  fingerprint of its results lines and the output column order.

The table is the rows of each run's active segment in the latest manifest.
A refresh fingerprints every accepted run folder, writes segments only for
new or changed folders (all of them if the output columns change), then
writes the next manifest. Unchanged folders keep their files. Only complete
manifests count, so a failure at any point leaves the previous table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.functions.run_names import name_matches
from benchlens.operators.combine import combine_runs, discover_runs
from benchlens.session import path_exists

ROW_SCHEMA = "line_no int, values map<string,string>, run_dir string, version int"
MANIFEST_SCHEMA = "run_dir string, version int, fingerprint string, columns string"


def manifest_numbers(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    """Number of every manifest, latest first, and whether it was written to its end; there is one for each refresh."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/manifest")
    storage = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in storage.listStatus(place)] if storage.exists(place) else []
    numbers = sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)
    return [(n, path_exists(spark, f"{table}/manifest/v={n}/_SUCCESS")) for n in numbers]


def run_fingerprints(listing: DataFrame, result_files: DataFrame, allow_suffix: bool) -> DataFrame:
    """Per accepted run folder with results: a fingerprint of its lines (count and XOR of line hashes)."""
    accepted = discover_runs(listing).where(F.col("has_results") & name_matches(F.col("run_name"), allow_suffix))
    lines = result_files.join(accepted.select(F.col("run_name").alias("run_dir")), "run_dir", "left_semi")
    return lines.groupBy("run_dir").agg(
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.bit_xor(F.xxhash64("line_no", "line")).cast("string")).alias("fingerprint")
    )


def current_manifest(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest complete manifest of a stored table, or None when the table does not exist yet."""
    latest = next((n for n, complete in manifest_numbers(spark, table) if complete), None)
    return None if latest is None else spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table}/manifest/v={latest}")


def read_combined_table(spark: SparkSession, table: str) -> DataFrame:
    """Rows ``(run_dir, line_no, values)`` of the active segments."""
    manifest = current_manifest(spark, table)
    if manifest is None:
        raise FileNotFoundError(f"no combined table at {table}")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{table}/rows")
    return rows.join(manifest.select("run_dir", "version"), ["run_dir", "version"], "left_semi").select("run_dir", "line_no", "values")


def refresh_combined(spark: SparkSession, listing: DataFrame, result_files: DataFrame, table: str,
                     allow_suffix: bool = False, backfill_memory: bool = True) -> DataFrame:
    """Bring the stored table up to date with the current listing and files (creating it if absent).

    Raises ``ValueError`` before writing anything when no accepted run has a
    results header; the old table then stays as it was.
    """
    combined = combine_runs(listing, result_files, allow_suffix, backfill_memory)
    columns = ",".join(combined.columns)
    # A number of its own for every attempt: rows of one that died before its manifest stay unused.
    version = uuid.uuid4().int >> 97
    prints = run_fingerprints(listing, result_files, allow_suffix).withColumn("columns", F.lit(columns))
    old = current_manifest(spark, table)
    if old is None:
        changed = prints
        keep = None
    else:
        same = prints.join(old.select("run_dir", "fingerprint", "columns", F.col("version").alias("old_version")),
                           ["run_dir", "fingerprint", "columns"], "left")
        same = same.persist()
        changed = same.where(F.col("old_version").isNull()).select("run_dir", "fingerprint", "columns")
        keep = same.where(F.col("old_version").isNotNull()).select(
            "run_dir", F.col("old_version").alias("version"), "fingerprint", "columns"
        )
        removed = old.join(prints, "run_dir", "left_anti").limit(1).count()
        if changed.limit(1).count() == 0 and removed == 0:
            same.unpersist()
            return read_combined_table(spark, table)
    rows = combined.rows.join(changed.select("run_dir"), "run_dir", "left_semi")
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("run_dir", "version").parquet(f"{table}/rows")
    manifest = changed.select("run_dir", F.lit(version).alias("version"), "fingerprint", "columns")
    if keep is not None:
        manifest = manifest.unionByName(keep)
    # An attempt that died while it wrote its manifest has used up its number.
    taken = max((n for n, _ in manifest_numbers(spark, table)), default=0)
    manifest.write.mode("errorifexists").parquet(f"{table}/manifest/v={taken + 1}")
    if old is not None:
        same.unpersist()
    return read_combined_table(spark, table)
