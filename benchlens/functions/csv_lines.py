"""Split CSV text lines into string cells with Spark's own CSV parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comma separated, double-quote quoting, a doubled quote escapes a quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_csv(line: Column, width: int) -> Column:
    """Struct of the first ``width`` cells (``c0``, ``c1``, ...) of a CSV line; absent cells NULL."""
    width = max(int(width), 1)
    schema = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(line, schema, CSV_OPTIONS)


def cells_array(parsed: Column, width: int) -> Column:
    """The parsed struct as an array of its cells."""
    return F.array(*[parsed[f"c{i}"] for i in range(max(int(width), 1))])


def with_csv_cells(df: DataFrame, line: str, width: int, out: str) -> DataFrame:
    """Add ``out``: the cells of CSV column ``line``, parsed once per row in its own projection."""
    parsed = df.select("*", parse_csv(F.col(line), width).alias("_csv"))
    return parsed.select(*[c for c in df.columns], cells_array(F.col("_csv"), width).alias(out))


def upper_field_count(line: Column) -> Column:
    """An upper bound of a CSV line's field count: its commas plus one."""
    return F.size(F.split(line, ",", -1))


def field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def header_names(cells: Column, line: Column, width: int) -> Column:
    """Header names from a line's parsed cells, empty names kept in place."""
    n = F.least(field_count(line), F.lit(max(int(width), 1)))
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.coalesce(F.get(cells, i), F.lit("")))
