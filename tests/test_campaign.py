"""Comparisons of two sides, and reports that start from files."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from benchlens.operators import compare, request_memory
from benchlens.plans import campaign, measurement

RESULTS = "model string, n long, t long, prompt_length string, concurrency long, engine string, ttft_ms long, predicted_per_token_ms double, peak_memory_mb double"


def test_engines_are_compared_per_configuration(spark):
    rows = [
        ("m", 1, 4, "short", 1, "vanilla", 100, 10.0, None), ("m", 1, 4, "short", 1, "vanilla", 0, None, None),
        ("m", 1, 4, "short", 1, "turboquant", 25, 5.0, 7.0), ("m", 2, 4, "short", 1, "turboquant", 9, 1.0, 2.0),
        ("m", 1, 4, "", 1, "vanilla", 1, 1.0, 1.0), (None, 1, 4, "short", 1, "vanilla", 1, 1.0, 1.0), ("m", 1, 4, "short", 1, "Vanilla", 1, 1.0, 1.0),
        ("M", 1, 4, "short", 1, "vanilla", 0, 0.0, 1.0), ("M", 1, 4, "short", 1, "turboquant", 3, 3.0, 2.0),
    ]
    got = {tuple(r)[:2]: tuple(r)[5:] for r in compare.compare_engines(spark.createDataFrame(rows, RESULTS)).collect()}
    assert got == {
        ("m", 1): (2, 1, 50.0, 25.0, 10.0, 5.0, None, 7.0, 0.5, 0.5, None),
        ("m", 2): (0, 1, None, 9.0, None, 1.0, None, 2.0, None, None, None),
        ("M", 1): (1, 1, 0.0, 3.0, 0.0, 3.0, 1.0, 2.0, None, None, 2.0),
    }


def test_campaigns_are_compared_per_family(spark):
    schema = "model_clean string, engine string, prompt_length string, n int, concurrency int, ttft_ms long, predicted_per_token_ms double"
    old = spark.createDataFrame([("f", "vanilla", "short", 1, 1, 10, 4.0), ("f", "vanilla", "short", 1, 1, 30, None), ("f", None, "short", 1, 1, 30, 1.0)], schema)
    new = spark.createDataFrame([("f", "vanilla", "short", 1, 1, 40, 2.0), ("g", "vanilla", "short", 1, 2, 5, 5.0)], schema)
    got = {r["model_clean"]: tuple(r)[5:] for r in compare.compare_campaigns(old, new).collect()}
    assert got == {"f": (2, 1, 20.0, 40.0, 4.0, 2.0, 2.0, 0.5), "g": (0, 1, None, 5.0, None, 5.0, None, None)}


def test_campaign_figures_equal_the_reports_over_the_measured_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    figures = campaign.campaign_report(spark, root, str(tmp_path / "out")).collect()
    measured = measurement.measured_rows(spark, root).collect()
    files_written = {p.parent.name: p.read_text() for p in (tmp_path / "out" / "results").glob("*/results.csv")}
    assert set(files_written) == {r["run_name"] for r in measured}
    assert len(list((tmp_path / "out" / "combined").glob("*.csv"))) == 1
    got = {tuple(r)[:4]: r["value"] for r in figures}
    assert len(got) == len(figures) and {r["report"] for r in figures} == {"slowdown", "ttft", "tpot", "node_scaling", "memory"}
    peaks = {}
    for r in measured:
        if r["n"] == 1 and r["concurrency"] == 1:
            peaks.setdefault(("memory", r["model"], r["engine"], r["prompt_length"]), []).append(r["peak_memory_mb"])
    assert {k: v for k, v in got.items() if k[0] == "memory"} == {k: pytest.approx(sum(v) / len(v)) for k, v in peaks.items()}


def test_configurations_that_no_other_beats(spark):
    rows = [
        ("m", "short", "vanilla", 1, 4, 1, 10, 5, 2.0), ("m", "short", "vanilla", 1, 4, 1, 30, 5, 4.0),  # means 20 and 3
        ("m", "short", "vanilla", 1, 8, 1, 20, 5, 3.0),  # more cores for the same
        ("m", "short", "turboquant", 2, 2, 1, 20, 5, 3.0 + 1e-13),  # equally good
        ("m", "short", "vanilla", 1, 8, 2, 90, 5, 9.0),  # slower, but serves two
        ("m", "short", "vanilla", 1, 1, 1, 0, 5, 1.0), ("m", "short", "vanilla", 1, 1, 1, 1, 0, 1.0), ("m", "short", "vanilla", 1, 1, 1, 1, 1, None),  # failed
        ("m", "long", "vanilla", 9, 9, 1, 900, 5, 90.0),
    ]
    measured = spark.createDataFrame(rows, "model string, prompt_length string, engine string, n int, t int, concurrency int, ttft_ms long, tokens_predicted long, predicted_per_token_ms double")
    got = {tuple(r)[1:8] for r in compare.best_configurations(measured).collect()}
    assert got == {("short", "vanilla", 1, 4, 1, 4, 2), ("short", "turboquant", 2, 2, 1, 4, 1), ("short", "vanilla", 1, 8, 2, 8, 1), ("long", "vanilla", 9, 9, 1, 81, 1)}


def test_memory_of_requests_equals_a_plain_search(spark):
    draw, start = random.Random(6), datetime(2026, 1, 1, tzinfo=timezone.utc)
    seen = [(run, draw.randrange(20_000), draw.randrange(100)) for run in "aab" for _ in range(40)]
    seen += [("a", seen[0][1], 500), seen[1]]
    asked = [(run, f"{run}/{i}", s := draw.randrange(22_000), s + draw.choice([0, 5, 700, 9000])) for run in "abc" for i in range(25)] + [("a", "a/first", 0, 0), ("a", "a/tie", seen[0][1], seen[0][1])]
    at = lambda s: start + timedelta(seconds=s)
    snapshots = spark.createDataFrame([(r, at(s), f"VmRSS:\t{kb} kB") for r, s, kb in seen] + [("a", at(1), "no memory here")], "run_name string, ts timestamp, status_text string")
    requests = spark.createDataFrame([(r, i, at(a), at(b)) for r, i, a, b in asked], "run_name string, request_id string, start_ts timestamp, end_ts timestamp")
    expected = set()
    for run, name, a, b in asked:
        own = [(s, kb) for r, s, kb in seen if r == run]
        first = max(((s, kb) for s, kb in own if s <= a), default=(0, None))[1]
        peak = max([kb for s, kb in own if a <= s <= b] + ([] if first is None else [first]), default=None)
        expected.add((run, name, first, peak, None if None in (first, peak) else peak - first, None if peak is None else peak == max(kb for _, kb in own)))
    assert {tuple(r) for r in request_memory.request_memory(requests, request_memory.memory_snapshots(snapshots)).collect()} == expected
