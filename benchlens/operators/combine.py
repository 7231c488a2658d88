"""Combine the results files of many run folders into one table.

Each run folder is named by the run-name grammar and may hold a
``results.csv``. Files differ in their headers: columns are missing, moved
or added. Every line is therefore bound to the names of its own file's
header, on the executors, and combined by name. The first accepted file (in
byte order of folder names) fixes the output columns; name-derived metadata
fills only the columns a file lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlens.functions.csv_lines import header_names, upper_field_count, with_csv_cells
from benchlens.functions.run_names import METADATA_COLUMNS, name_matches, parsed_name_columns

PEAK_MEMORY = "peak_memory_mb"
NOT_MEASURED = "N/A"


def discover_runs(listing: DataFrame) -> DataFrame:
    """Candidate run folders ``(run_name, has_results)``; plain files are ignored."""
    return listing.where(F.col("is_dir")).select(F.col("entry_name").alias("run_name"), "has_results")


def parse_run_names(runs: DataFrame, allow_suffix: bool) -> DataFrame:
    """Run dimension from folder names; names outside the grammar give no row."""
    name = F.col("run_name")
    meta = runs.where(name_matches(name, allow_suffix)).select("run_name", _metadata_struct(allow_suffix).alias("_meta"))
    return meta.select("run_name", *[F.col("_meta")[c].alias(c) for c in ["model", "n", "t", "run_group", "prompt_id", "concurrency"]])


def audit_runs(runs: DataFrame, allow_suffix: bool) -> DataFrame:
    """Folders skipped by combining: ``no_match`` first, then ``missing_results``."""
    matches = name_matches(F.col("run_name"), allow_suffix)
    reason = F.when(~matches, F.lit("no_match")).when(~F.col("has_results"), F.lit("missing_results"))
    return runs.select("run_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def header_width(result_files: DataFrame) -> int:
    """Upper bound of the field count of any header line (metadata for the CSV schema)."""
    row = result_files.where(F.col("line_no") == 0).agg(F.max(upper_field_count(F.col("line"))).alias("w")).first()
    return int(row["w"] or 1)


def _places(names):
    """Names of a header with their places; a repeated name keeps its last one, as in a dict."""
    placed = F.transform(names, lambda name, i: F.struct(name.alias("name"), i.alias("place")))
    return F.filter(placed, lambda e: ~F.array_contains(F.slice(names, e["place"] + 2, F.size(names)), e["name"]))


def scan_run_results(result_files: DataFrame, runs: DataFrame, width: int | None = None) -> DataFrame:
    """Every data line of every results file as string cells under its own header.

    ``runs`` is :func:`discover_runs`; only folders with a results file count.
    Returns ``run_name, line_no, source_columns, cells``; a short line leaves
    the rest of its cells empty and extra fields are dropped.
    """
    if width is None:
        width = header_width(result_files)
    accepted = runs.where(F.col("has_results")).select(F.col("run_name").alias("run_dir"))
    files = result_files.join(accepted, "run_dir", "left_semi")
    headers = with_csv_cells(files.where(F.col("line_no") == 0), "line", width, "_cells").select(
        "run_dir", header_names(F.col("_cells"), F.col("line"), width).alias("source_columns")
    ).select("*", _places(F.col("source_columns")).alias("places"))
    lines = with_csv_cells(files.where(F.col("line_no") > 0), "line", width, "raw").select("run_dir", "line_no", "raw")
    bound = lines.join(headers, "run_dir")
    cells = F.transform("places", lambda e: F.struct(e["name"], F.coalesce(F.get(F.col("raw"), e["place"]), F.lit(""))))
    return bound.select(
        F.col("run_dir").alias("run_name"), F.col("line_no").cast("int").alias("line_no"), "source_columns",
        F.map_from_entries(cells).alias("cells"),
    )


def _metadata_struct(allow_suffix: bool):
    cols = parsed_name_columns(F.col("run_name"), allow_suffix)
    return F.struct(*[cols[c].alias(c) for c in METADATA_COLUMNS])


def attach_run_metadata(scanned: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add name-derived metadata only for columns the row's file lacks."""
    joined = scanned.join(parsed, "run_name")
    extra = F.filter(
        F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in METADATA_COLUMNS]),
        lambda e: ~F.array_contains(F.col("source_columns"), e["key"]),
    )
    cells = F.map_from_entries(F.concat(F.map_entries(F.col("cells")), extra))
    return joined.select("run_name", "line_no", cells.alias("cells"))


@dataclass
class Combined:
    """Combined rows ``(run_dir, line_no, values)`` and the output column order."""

    rows: DataFrame
    columns: list


def output_columns(first_header: list, backfill_memory: bool) -> list:
    """Metadata the first header lacks, then that header, then peak memory if backfilled."""
    header = list(dict.fromkeys(first_header))
    cols = [c for c in METADATA_COLUMNS if c not in header] + header
    if backfill_memory and PEAK_MEMORY not in header:
        cols.append(PEAK_MEMORY)
    return cols


def first_header(result_files: DataFrame, accepted: DataFrame):
    """Header-width bound and the first accepted results header line, in one pass.

    Returns ``(width, line)``; ``line`` is None when no accepted run has a
    header. Only this metadata reaches the driver.
    """
    headers = result_files.where(F.col("line_no") == 0)
    flagged = headers.join(
        accepted.select(F.col("run_name").alias("run_dir"), F.lit(True).alias("ok")), "run_dir", "left"
    )
    row = flagged.agg(
        F.max(upper_field_count(F.col("line"))).alias("w"),
        F.min_by(F.col("line"), F.when(F.col("ok"), F.col("run_dir"))).alias("first"),
    ).first()
    return int(row["w"] or 1), row["first"]


def combine_runs(listing: DataFrame, result_files: DataFrame, allow_suffix: bool, backfill_memory: bool) -> Combined:
    """UNION ALL of the accepted runs' results lines by column name, duplicates kept.

    Raises ``ValueError`` when no accepted run has a results file with a header.
    """
    runs = discover_runs(listing)
    accepted = runs.where(F.col("has_results") & name_matches(F.col("run_name"), allow_suffix))
    width, line = first_header(result_files, accepted)
    if line is None:
        raise ValueError("no accepted run folder holds a results file")
    scanned = scan_run_results(result_files, accepted, width)
    spark = result_files.sparkSession
    first = with_csv_cells(spark.createDataFrame([(line,)], "line string"), "line", width, "_cells").select(
        header_names(F.col("_cells"), F.col("line"), width).alias("h")
    ).first()
    columns = output_columns(list(first["h"]), backfill_memory)
    staged = scanned.select("run_name", "line_no", "source_columns", "cells", _metadata_struct(allow_suffix).alias("_meta"))
    src, meta = F.col("source_columns"), F.col("_meta")

    def value(c):
        expr = F.when(F.array_contains(src, F.lit(c)), F.coalesce(F.col("cells")[c], F.lit("")))
        if c in METADATA_COLUMNS:
            return expr.otherwise(meta[c])
        if backfill_memory and c == PEAK_MEMORY:
            return expr.otherwise(F.lit(NOT_MEASURED))
        return expr.otherwise(F.lit(""))

    values = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[value(c) for c in columns]))
    rows = staged.select(F.col("run_name").alias("run_dir"), "line_no", values.alias("values"))
    return Combined(rows=rows, columns=columns)


def combined_table(combined: Combined) -> DataFrame:
    """Combined rows as string columns in output order (the CSV layout)."""
    return combined.rows.select(
        "run_dir", "line_no", *[F.col("values")[c].alias(c) for c in combined.columns]
    )
