"""Node readings, their assignment to requests, and memory peaks."""

import datetime as dt

from benchlens.operators import telemetry as tm

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
READINGS = "run_name string, node string, node_idx int, ts timestamp, source string, line string, rx string, tx string"


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_decode_cases(spark):
    rows = [
        ("a", "head", 0, at(0), "local", "cpu  10 0 10 70 10 0 0 0 0 0", "2048", "1024"),
        ("a", "head", 0, at(1), "local", "cpu", "5", "6"),
        ("a", "head", 0, at(2), "local", "cpu  1 2 3 4", "", "7"),
        ("b", "w1", 1, at(0), "remote", "12.5 100", None, None),
        ("b", "w1", 1, at(1), "remote", "12.5 100 200", None, None),
        ("b", "w1", 1, at(2), "remote", "ssh: connect to host w1 port 22: Connection timed out", None, None),
    ]
    out = [(r["cpu"], r["rx"], r["tx"]) for r in tm.decode_node_samples(spark.createDataFrame(rows, READINGS)).collect()]
    assert out == [(30.0, 2048, 1024), (0.0, 5, 6), (60.0, 0, 0), (0.0, 0, 0), (12.5, 100, 200), (0.0, 0, 0)]


def test_node_usage_and_packing(spark):
    spans = spark.createDataFrame([("run", "q", at(0), at(10))], "run_name string, request_id string, start_ts timestamp, end_ts timestamp")
    samples = spark.createDataFrame(
        [
            ("run", "w1", 1, at(0), 99.0, 1024, 0), ("run", "w1", 1, at(3), 10.0, 0, 0),
            ("run", "w1", 1, at(6), 20.0, 0, 0), ("run", "w1", 1, at(10), 99.0, 3072, 256),
            ("run", "w2", 2, at(0), 50.0, 2048, 1024), ("run", "w2", 2, at(10), 0.0, 0, 0),
            ("run", "w2", 2, at(11), 5.0, 9, 9),
        ],
        "run_name string, node string, node_idx int, ts timestamp, cpu double, rx long, tx long",
    )
    usage = tm.node_usage(spans, samples)
    got = {r["node"]: (r["cpu_pct"], r["rx_kb"], r["tx_kb"]) for r in usage.collect()}
    assert got == {"w1": (15.0, 2.0, 0.2), "w2": (0.0, -2.0, -1.0)}
    packed = tm.pack_node_usage(usage).collect()[0]
    assert (packed["nodes_cpu_pct"], packed["nodes_net_rx_kb"], packed["nodes_net_tx_kb"]) == ("15.0,0.0", "2.0,-2.0", "0.2,-1.0")
    phases = [r["phase"] for r in tm.samples_in_request(spans, samples).where("node = 'w1'").orderBy("ts").collect()]
    assert phases == ["start", "loop", "loop", "end"]


def test_span_join_is_not_cartesian(spark, sf001):
    from benchlens.operators import stream as st

    spans = tm.request_spans(st.fold_responses(spark.read.parquet(f"{sf001}/token_stream.parquet")))
    samples = tm.decode_node_samples(spark.read.parquet(f"{sf001}/node_readings.parquet"))
    plan = tm.grouped_request_samples(spans, samples)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_more_readings_are_spread_over_more_tasks(spark, monkeypatch):
    """Made-up log: two requests of a minute that share its readings, for each of 20 runs."""
    runs = spark.range(20).selectExpr("concat('run', id) AS run_name")
    spans = runs.crossJoin(spark.range(2)).selectExpr("run_name", "concat(run_name, '/', id) AS request_id", "timestamp_seconds(0) AS start_ts", "timestamp_seconds(59) AS end_ts")
    samples = runs.crossJoin(spark.range(50)).selectExpr("run_name", "'w' AS node", "0 AS node_idx", "timestamp_seconds(id) AS ts", "1.0D AS cpu", "id AS rx", "id AS tx")
    few = [sorted(map(repr, job(spans, samples).collect())) for job in (tm.samples_in_request, tm.node_usage)]
    monkeypatch.setattr(tm, "TASK_READINGS", 50)
    assert tm.samples_in_request(spans, samples).rdd.getNumPartitions() == 40
    plan = tm.node_usage(spans, samples)._jdf.queryExecution().executedPlan().toString()
    assert "20), REPARTITION_BY_NUM" in plan
    assert few == [sorted(map(repr, job(spans, samples).collect())) for job in (tm.samples_in_request, tm.node_usage)]


def test_peak_memory(spark):
    status = spark.createDataFrame(
        [
            ("r", at(0), "Name:\tx\nVmRSS:\t1024 kB\n"), ("r", at(1), "VmHWM:\t9 kB\n"),
            ("r", at(2), "VmRSS:\t2304 kB\nVmRSS:\t9999999 kB\n"),
            ("r", at(3), "cat: /proc/1/status: No such file or directory"),
        ],
        "run_name string, ts timestamp, status_text string",
    )
    series = tm.decode_memory_samples(status)
    assert [r["vmrss_kb"] for r in series.orderBy("timestamp_ms").collect()] == [1024, 2304]
    assert tm.peak_memory(series).collect()[0]["peak_memory_mb"] == 2.2


def test_attach_peak_memory(spark):
    tagged = spark.createDataFrame([("a", "r1", 1), ("b", "r2", 1), ("c", "r3", 2)], "request_id string, run_name string, n int")
    peaks = spark.createDataFrame([("r1", 5.5), ("r3", 7.0)], "run_name string, peak_memory_mb double")
    got = {r["request_id"]: r["peak_memory_mb"] for r in tm.attach_peak_memory(tagged, peaks).collect()}
    assert got == {"a": 5.5, "b": 0.0, "c": None}


def test_node_usage_by_phase(spark):
    import datetime as dt

    from benchlens.operators import telemetry as tm

    # Made-up counters in bytes; the reading at 30 s failed and was decoded as zeros.
    start = dt.datetime(2026, 3, 1, 11, 59, 0)
    samples = spark.createDataFrame(
        [("r", "a", 0, start + dt.timedelta(seconds=s), 1.0, rx, tx)
         for s, rx, tx in ((0, 10240, 1024), (20, 12288, 2048), (30, 0, 0), (40, 15360, 2048), (7200, 20480, 4096))],
        "run_name string, node string, node_idx int, ts timestamp, cpu double, rx long, tx long",
    )
    spans = spark.createDataFrame(
        [("r", "q", start + dt.timedelta(seconds=10), start + dt.timedelta(seconds=30))],
        "run_name string, request_id string, start_ts timestamp, end_ts timestamp",
    )
    got = {r["phase"]: (r["readings"], r["rx_kb"], r["tx_kb"]) for r in tm.node_usage_by_phase(spans, samples).collect()}
    assert got == {"in_flight": (1, 2.0, 1.0), "idle": (3, 8.0, 2.0)}


def test_cpu_by_phase_comes_from_differences(spark):
    # Made-up readings; the one at 20 s has no CPU line, the one at 30 s no traffic, and the last is an hour later.
    lines = ((0, "cpu 500 0 0 500", "1024"), (10, "cpu 590 0 0 510", "2048"), (20, "cpu", "3072"), (30, "cpu 650 0 0 550", ""), (3700, "cpu 660 0 0 640", "4096"))
    readings = [("r", "head", 0, at(s), "local", line, rx, rx) for s, line, rx in lines]
    readings += [("r", "w1", 1, at(s), "remote", f"50.0 {s + 1024} 0", None, None) for s in (0, 10)]
    samples = tm.decode_node_counters(spark.createDataFrame(readings, READINGS))
    spans = spark.createDataFrame([("r", "q", at(5), at(35))], "run_name string, request_id string, start_ts timestamp, end_ts timestamp")
    got = {(r["node"], r["phase"]): (r["readings"], r["cpu_pct"], r["rx_kb"]) for r in tm.node_usage_by_phase(spans, samples).collect()}
    assert got == {
        ("head", "in_flight"): (3, 75.0, 2.0), ("head", "idle"): (2, 10.0, 1.0),
        ("w1", "in_flight"): (1, None, 0.0), ("w1", "idle"): (1, None, 0.0),
    }
