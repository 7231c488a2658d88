"""Combining results files whose headers differ."""

import pytest
from pyspark.sql import functions as F

from benchlens.operators import combine as cb
from benchlens.operators import reports as rp

MID = "__n1__t46__tr1__mt8__tqFALSE__"
LISTING = "entry_name string, is_dir boolean, has_results boolean, results_bytes long"
FILES = "run_dir string, line_no int, line string"


def worked_case(spark):
    listing = spark.createDataFrame(
        [(f"a{MID}long", True, True, 20), (f"b{MID}short", True, True, 30), (f"c{MID}medium__c4", True, True, 20),
         (f"d{MID}short", True, False, None), ("junk", True, True, 20), ("notes.txt", False, False, None)],
        LISTING,
    )
    files = spark.createDataFrame(
        [(f"a{MID}long", 0, "trial,ttft_ms"), (f"a{MID}long", 1, "1,10"),
         (f"b{MID}short", 0, "ttft_ms,prompt_id,extra"), (f"b{MID}short", 1, "20,,x"),
         (f"c{MID}medium__c4", 0, "ttft_ms,trial"), (f"c{MID}medium__c4", 1, "30,2"),
         ("junk", 0, "trial,ttft_ms"), ("junk", 1, "1,99")],
        FILES,
    )
    return listing, files


def rows_of(combined):
    table = cb.combined_table(combined).orderBy("run_dir", "line_no")
    return [tuple(r[c] for c in combined.columns) for r in table.collect()]


def test_worked_case_suffixed(spark):
    listing, files = worked_case(spark)
    comb = cb.combine_runs(listing, files, allow_suffix=True, backfill_memory=True)
    assert comb.columns == ["run_group", "model", "n", "t", "prompt_id", "concurrency", "trial", "ttft_ms", "peak_memory_mb"]
    assert rows_of(comb) == [
        ("vanilla", "a", "1", "46", "3", "1", "1", "10", "N/A"),
        ("vanilla", "b", "1", "46", "", "1", "", "20", "N/A"),
        ("vanilla", "c", "1", "46", "2", "4", "2", "30", "N/A"),
    ]


def test_worked_case_variants(spark):
    listing, files = worked_case(spark)
    strict = cb.combine_runs(listing, files, allow_suffix=False, backfill_memory=True)
    assert [r[1] for r in rows_of(strict)] == ["a", "b"]
    conc = cb.combine_runs(listing, files, allow_suffix=True, backfill_memory=False)
    assert "peak_memory_mb" not in conc.columns and len(rows_of(conc)) == 3
    audit = {r["run_name"]: r["reason"] for r in cb.audit_runs(cb.discover_runs(listing), True).collect()}
    assert audit == {f"d{MID}short": "missing_results", "junk": "no_match"}


def test_empty_root_is_an_error(spark):
    listing = spark.createDataFrame([("junk", True, True, 1)], LISTING)
    files = spark.createDataFrame([("junk", 0, "a")], FILES)
    with pytest.raises(ValueError):
        cb.combine_runs(listing, files, True, True)


def test_run_names(spark):
    names = [f"Model__x{MID}long", f"m{MID}short__c8", f"m{MID}short__c8x", "m__n1__t1__tr1__mt1__tqTRUE__long", "bad"]
    runs = spark.createDataFrame([(n, True) for n in names], "run_name string, has_results boolean")
    strict = {r["run_name"]: r.asDict() for r in cb.parse_run_names(runs, False).collect()}
    loose = {r["run_name"]: r.asDict() for r in cb.parse_run_names(runs, True).collect()}
    assert set(strict) == {names[0], names[3]}
    assert set(loose) == {names[0], names[1], names[3]}
    assert strict[names[0]]["model"] == "Model__x" and loose[names[1]]["concurrency"] == "8"
    assert strict[names[3]]["run_group"] == "turboquant" and strict[names[3]]["prompt_id"] == "3"


def test_quoted_short_and_repeated_lines(spark):
    run = f"q{MID}long"
    listing = spark.createDataFrame([(run, True, True, 9)], LISTING)
    files = spark.createDataFrame(
        [(run, 0, 'trial,"server, build",model'), (run, 1, '1,"x ""y"", z",'), (run, 2, "2"), (run, 3, "2")], FILES
    )
    comb = cb.combine_runs(listing, files, allow_suffix=False, backfill_memory=False)
    got = [(r["trial"], r["server, build"], r["model"], r["n"]) for r in cb.combined_table(comb).orderBy("line_no").collect()]
    assert got == [("1", 'x "y", z', "", "1"), ("2", "", "", "1"), ("2", "", "", "1")]


def test_typed_read(spark):
    rows = spark.createDataFrame(
        [("r", 1, {"ttft_ms": "12", "prompt_ms": "nan", "peak_memory_mb": "N/A", "truncated": "True", "n": "", "model": "m"})],
        "run_dir string, line_no int, values map<string,string>",
    )
    r = rp.read_results(rows).collect()[0]
    assert (r["ttft_ms"], r["prompt_ms"], r["peak_memory_mb"], r["truncated"], r["n"], r["engine"]) == (12, None, None, True, None, None)
    assert rp.drop_unmeasured_memory(rows).count() == 0
    assert rows.select(F.lit(1)).count() == 1
