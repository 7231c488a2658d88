"""Refreshing a stored combined table in place."""

import glob
import pathlib
import tempfile

import pytest

from benchlens.operators.combine import combine_runs
from benchlens.operators.refresh import read_combined_table, refresh_combined

MID = "__n1__t46__tr1__mt8__tqFALSE__"
LISTING = "entry_name string, is_dir boolean, has_results boolean, results_bytes long"
FILES = "run_dir string, line_no int, line string"


def tables(spark, runs):
    listing = spark.createDataFrame([(name, True, True, 10) for name in runs], LISTING)
    files = spark.createDataFrame([(name, i, line) for name, lines in runs.items() for i, line in enumerate(lines)], FILES)
    return listing, files


def rows(df):
    return sorted((r["run_dir"], r["line_no"], sorted(r["values"].items())) for r in df.collect())


def test_refresh_equals_recombination(spark):
    table = tempfile.mkdtemp(prefix="refresh-") + "/table"
    old = {f"a{MID}short": ["trial,ttft_ms", "1,10"], f"b{MID}long": ["trial,ttft_ms", "1,20"], f"c{MID}medium": ["trial,ttft_ms", "1,30"]}
    refresh_combined(spark, *tables(spark, old), table)
    untouched = sorted(glob.glob(f"{table}/rows/run_dir=a*/*/*.parquet"))
    new = {f"a{MID}short": ["trial,ttft_ms", "1,10"], f"b{MID}long": ["trial,ttft_ms", "1,21", "2,22"], f"d{MID}long": ["trial,ttft_ms", "3,40"]}
    listing, files = tables(spark, new)
    got = refresh_combined(spark, listing, files, table)
    assert rows(got) == rows(combine_runs(listing, files, False, True).rows)
    assert sorted(glob.glob(f"{table}/rows/run_dir=a*/*/*.parquet")) == untouched
    manifests = sorted(glob.glob(f"{table}/manifest/v=*"))
    again = refresh_combined(spark, listing, files, table)
    assert sorted(glob.glob(f"{table}/manifest/v=*")) == manifests
    assert rows(again) == rows(got)


def test_new_first_header_rewrites_every_run(spark):
    table = tempfile.mkdtemp(prefix="refresh-") + "/table"
    old = {f"b{MID}long": ["trial,ttft_ms", "1,20"]}
    refresh_combined(spark, *tables(spark, old), table)
    new = {f"a{MID}short": ["ttft_ms,trial,engine", "5,1,vanilla"], f"b{MID}long": ["trial,ttft_ms", "1,20"]}
    listing, files = tables(spark, new)
    got = refresh_combined(spark, listing, files, table)
    assert rows(got) == rows(combine_runs(listing, files, False, True).rows)


def test_error_keeps_old_table(spark):
    table = tempfile.mkdtemp(prefix="refresh-") + "/table"
    old = {f"b{MID}long": ["trial,ttft_ms", "1,20"]}
    before = rows(refresh_combined(spark, *tables(spark, old), table))
    with pytest.raises(ValueError):
        refresh_combined(spark, *tables(spark, {"junk": ["a", "1"]}), table)
    assert rows(read_combined_table(spark, table)) == before


@pytest.mark.parametrize("finished", [0, 1])
def test_refresh_after_an_attempt_that_died_in_its_manifest(spark, finished):
    """The first refresh, or a later one, left a manifest folder without its marker of success."""
    table = tempfile.mkdtemp(prefix="refresh-") + "/table"
    old = {f"b{MID}long": ["trial,ttft_ms", "1,20"]}
    if finished:
        refresh_combined(spark, *tables(spark, old), table)
    half = pathlib.Path(f"{table}/manifest/v={finished + 1}")
    (half / "_temporary").mkdir(parents=True)
    spark.createDataFrame([("ghost", 1, "1:1", "trial")], "run_dir string, version int, fingerprint string, columns string").write.parquet(f"{half}/part")
    next(half.glob("part/part-*.parquet")).rename(half / "part-00000.parquet")
    new = {f"a{MID}short": ["trial,ttft_ms", "1,10"], f"b{MID}long": ["trial,ttft_ms", "1,21"]}
    listing, files = tables(spark, new)
    for _ in range(2):
        assert rows(refresh_combined(spark, listing, files, table)) == rows(combine_runs(listing, files, False, True).rows)
