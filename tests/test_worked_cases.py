"""Operators on a few made-up rows with results worked out by hand."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from benchlens.operators import combine as cb
from benchlens.operators import reports as rp
from benchlens.operators import telemetry as tm
from benchlens.plans import measurement
from benchlens.sinks import writers as wr

PLANS = "run_name string, model string, n int, t int, trials int, max_tokens int, turbo string, prompt_length string, concurrency int, prompts int"


def test_run_metadata_fills_only_columns_that_a_file_lacks(spark):
    runs = spark.createDataFrame([("m__n2__t4__tr1__mt8__tqTRUE__long__c8", True)], "run_name string, has_results boolean")
    lines = spark.createDataFrame([(runs.first()[0], i, line) for i, line in enumerate(["n,ttft_ms", "9,5", ",6"])], "run_dir string, line_no int, line string")
    got = {r["line_no"]: r["cells"] for r in cb.attach_run_metadata(cb.scan_run_results(lines, runs), cb.parse_run_names(runs, True)).collect()}
    named = {"model": "m", "t": "4", "run_group": "turboquant", "prompt_id": "3", "concurrency": "8"}
    assert got == {1: {"n": "9", "ttft_ms": "5", **named}, 2: {"n": "", "ttft_ms": "6", **named}}


def test_slices_never_match_null(spark):
    rows = spark.createDataFrame([("long", 1, 7), ("long", None, 8), (None, 1, 9), ("LONG", 1, 10)], "prompt_length string, n int, ttft_ms int")
    assert [tuple(r) for r in rp.slice_results(rows, ["ttft_ms"], prompt_length="long", n=1).collect()] == [(7,)]


def test_summary_of_combined_results(spark):
    values = [("r", 1, 1, 10.0), ("r", 1, 1, 13.0), ("r", 1, 1, None), ("r", None, 1, 5.0)]
    metrics = [F.col("x").cast("double").alias(m) for m in rp.SUMMARY_METRICS]
    results = spark.createDataFrame(values, "run_dir string, prompt_id long, concurrency long, x double").select("run_dir", "prompt_id", "concurrency", *metrics)
    got = {r["prompt_id"]: (r["rows"], r["wall_ms_mean"], r["wall_ms_std"]) for r in rp.summarize_combined(results).collect()}
    assert got == {1: (3, 11.5, 2.12), None: (1, 5.0, 0.0)}


def test_memory_series_without_numbers_are_skipped(spark):
    cells = [("1", "5"), ("2", "nan"), ("3", "Infinity"), ("x", "5"), ("4", None), ("5", "6.5")]
    series = spark.createDataFrame([("r", *c) for c in cells], "run_name string, timestamp_ms string, vmrss_kb string")
    assert {tuple(r) for r in tm.read_memory_samples(series).collect()} == {("r", 1, 5.0), ("r", 5, 6.5)}


def test_responses_come_back_exactly(spark, tmp_path):
    rows = [("r 1", "r 1/1/1/1", 1, 1, 2, ' "a",\n\tü', ""), ("r 1", "r 1/1/1/2", 1, 1, 2, "b", "漢😀\\")]
    wr.write_responses(spark.createDataFrame(rows, "run_name string, request_id string, trial int, prompt_id int, concurrency int, prompt string, response string"), str(tmp_path / "out"))
    assert {tuple(r) for r in wr.read_response_folders(spark, str(tmp_path / "out")).collect()} == set(rows)


def test_measure_job_writes_every_output(spark, sf001, tmp_path):
    out = measurement.run_measure_job(spark, sf001, str(tmp_path / "out"))
    measured = spark.read.parquet(out["measured"])
    key = ["run_name", "trial", "prompt_id", "concurrency", "ttft_ms", "wall_ms"]
    written = wr.read_results_folders(spark, out["results"]).select(*key)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, measured.select(*key).collect()))
    summaries = wr.read_summary_folders(spark, out["summary"], rp.summarize(measured))
    assert summaries.count() == measured.select("run_name", "prompt_id", "concurrency").distinct().count()
    texts = {(r["request_id"], r["response"]) for r in wr.read_response_folders(spark, out["responses"]).collect()}
    assert texts == {(r["request_id"], r["text"]) for r in measured.collect()}
    excluded = {r["request_id"] for r in spark.read.parquet(out["excluded"]).collect()}
    malformed = {r["request_id"] for r in measurement.request_metrics(spark, sf001).where("malformed_chunks > 0").collect()}
    assert malformed and excluded == malformed and not excluded & {name for name, _ in texts}
    assert datetime.fromtimestamp(wr.read_memory_folders(spark, out["memory"]).first()["timestamp_ms"] / 1000, timezone.utc).year > 2000
