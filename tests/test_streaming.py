"""Streaming jobs equal their batch twins, across micro-batches, late rows and a restart."""

import tempfile

import pytest
from pyspark.sql import functions as F
from benchlens.plans import measurement
from benchlens.streaming import measure as sm


def same(got, expected):
    return sorted(map(repr, got.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))


def split_source(spark, sf001, parts):
    """Write the stream table as several files in its stored order, a late copy of rows last."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    stream = spark.read.parquet(f"{sf001}/token_stream.parquet").withColumn("_i", F.monotonically_increasing_id())
    bounds = stream.approxQuantile("_i", [k / parts for k in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    for k in range(parts):
        chunk = stream.where((F.col("_i") > edges[k]) & (F.col("_i") <= edges[k + 1])).drop("_i")
        chunk.coalesce(1).write.parquet(f"{folder}/part{k:02d}")
    stream.drop("_i").limit(50).coalesce(1).write.parquet(f"{folder}/part{parts:02d}")
    return folder


def stop_after(query, batches):
    """Let a running query finish some micro-batches, then stop it in the middle of its sources."""
    while query.lastProgress is None or query.lastProgress["batchId"] < batches - 1:
        query.awaitTermination(1)
    query.stop()


LINES = "run_name string, request_id string, seq long, ts timestamp, kind string, line string"
READINGS = "run_name string, node string, node_idx int, ts timestamp, source string, line string, rx string, tx string"
STATUS = "run_name string, ts timestamp, status_text string"


@pytest.fixture(scope="module")
def logs(spark):
    """Three small made-up logs as folders of files: (token rows, node readings, memory snapshots) per file."""
    folder = tempfile.mkdtemp(prefix="stream-logs-")

    def at(second):
        return f"2026-01-01 23:59:{50 + second:02d}" if second < 10 else f"2026-01-02 00:00:{second - 10:02d}"

    def request(name, first, last, drop=()):
        text = 'data: {"choices": [{"delta": {"content": "%s"}}]}'
        rows = [("run", name, 0, at(first), "start", None), *(("run", name, i, at(first + i), "line", text % i) for i in range(1, last - first)), ("run", name, last - first, at(last), "end", None)]
        return [r for r in rows if r[2] not in drop]

    def readings(node, seconds):
        return [("run", node, int(node[1:]), at(s), "remote", f"{10 * s % 37}.5 {1000 * s} {2000 * s}", None, None) for s in seconds]

    def memory(second, kb):
        return [("run", at(second), f"Name:\tserver\nVmRSS:\t{kb} kB\n")]

    r1, r2 = request("run/1/1/1", 0, 14), request("run/1/2/1", 5, 9)
    files = [
        # The first request closes at once, before most of its readings; the second misses rows; the third never ends.
        (r1 + r2[:2] + request("run/1/3/1", 3, 12, drop=(9,)), readings("w1", [0, 1]), memory(0, 1024)),
        # Late rows, copies of a closed request, a reading of a node not seen before.
        (r2[2:] + r1[:4], readings("w1", [13, 14, 30]) + readings("w2", [6]), memory(9, 4096)),
        # Readings alone; the fourth request has both markers but lost a row.
        (request("run/1/4/1", 20, 25, drop=(2,)), readings("w1", [5, 7, 8, 21, 22, 23]) + readings("w2", [2, 9]), memory(20, 2048)),
    ]
    for i, tables in enumerate(files):
        for name, rows, schema in zip(("token_stream", "node_readings", "memory_status"), tables, (LINES, READINGS, STATUS)):
            times = [F.col(c).cast("timestamp") if c == "ts" else F.col(c) for c in (f.split()[0] for f in schema.split(", "))]
            spark.createDataFrame(rows, schema.replace("timestamp", "string")).select(*times).coalesce(1).write.parquet(f"{folder}/{name}.parquet/file={i}")
    return folder


def logged(spark, logs, name):
    return spark.read.parquet(f"{logs}/{name}.parquet").drop("file")


def test_measured_runs_are_completed_by_late_readings_and_snapshots(spark, logs):
    """One plan covers the made-up run on two nodes' worth of readings but a single node, so that peaks count."""
    plans = spark.createDataFrame(
        [("run", "m.gguf", 1, 1, 1, 64, "FALSE", "short", 1, 4)],
        "run_name string, model string, n int, t int, trials int, max_tokens int, turbo string, prompt_length string, concurrency int, prompts int",
    )
    out = tempfile.mkdtemp(prefix="stream-out-")
    sources = [f"{logs}/{name}.parquet" for name in ("token_stream", "node_readings", "memory_status")]
    sm.stream_measure_runs(spark, *sources, plans, out, f"{out}/ckpt", max_files=1)
    tables = type("Logs", (), {name: logged(spark, logs, name) for name in ("token_stream", "node_readings", "memory_status")})
    expected = measurement.measure(tables, plans)
    assert expected.count() == 4
    assert {r["peak_memory_mb"] for r in sm.read_measured(spark, out).collect()} == {4.0}
    assert same(sm.read_measured(spark, out), expected)
    on_disk = spark.read.option("header", True).csv(f"{out}/results/run_name=run")
    assert sorted(r["prompt_id"] for r in on_disk.collect()) == ["1", "2"]


def test_rows_of_many_runs_are_stored_in_few_files(spark):
    """Only the results have a folder for each run: opening one takes longer than writing a run's rows. Made-up runs."""
    names, out = [f"run{i}" for i in range(60)], tempfile.mkdtemp(prefix="stream-out-")
    plans = spark.createDataFrame(
        [(name, "m.gguf", 1, 1, 1, 64, "FALSE", "short", 1, 4) for name in names],
        "run_name string, model string, n int, t int, trials int, max_tokens int, turbo string, prompt_length string, concurrency int, prompts int",
    )
    rows = [(name, f"{name}/1/1/1", seq, kind) for name in names for seq, kind in enumerate(("start", "end"))]
    lines = spark.createDataFrame(rows, "run_name string, request_id string, seq long, kind string")
    lines.selectExpr("run_name", "request_id", "seq", "timestamp '2026-01-01' AS ts", "kind", "'' AS line").coalesce(1).write.parquet(f"{out}/lines")
    for name, schema in (("readings", READINGS), ("status", STATUS)):
        spark.createDataFrame([], schema).write.parquet(f"{out}/{name}")
    sm.stream_measure_runs(spark, f"{out}/lines", f"{out}/readings", f"{out}/status", plans, f"{out}/measure", f"{out}/ckpt")
    assert sorted(r["run_name"] for r in sm.read_measured(spark, f"{out}/measure").collect()) == sorted(names)
    for stored in ("tagged", "measured"):
        assert len(spark.read.parquet(f"{out}/measure/{stored}").inputFiles()) < 20
