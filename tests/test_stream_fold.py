"""Folding recorded token streams into per-request metrics."""

import datetime as dt
import random

from pyspark.sql import functions as F

from benchlens.functions import chunks
from benchlens.operators import stream as st

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = "run_name string, request_id string, seq long, ts timestamp, kind string, line string"


def at(ms):
    return T0 + dt.timedelta(microseconds=int(round(ms * 1000)))


def request_rows(request_id="r/1/1/1"):
    # Made-up stream of one request: keep-alive, empty content, reasoning and
    # content in one chunk, a finish chunk with an extra choice, [DONE], and a
    # timings chunk after [DONE].
    lines = [
        (10, ": keep-alive"),
        (50, 'data: {"choices":[{"delta":{"content":""}}]}'),
        (120.7, 'data: {"choices":[{"delta":{"content":"B","reasoning_content":"A"}}],"timings":{"prompt_n":7}}'),
        (200, 'data: {"choices":[{"delta":{"content":"C"},"finish_reason":"length"},{"delta":{"content":"X"}}]}'),
        (300, "data: [DONE]"),
        (350, 'data: {"choices":[],"timings":{"predicted_n":3}}'),
    ]
    rows = [("r", request_id, 0, at(0), "start", None)]
    rows += [("r", request_id, i + 1, at(ms), "line", text) for i, (ms, text) in enumerate(lines)]
    rows.append(("r", request_id, len(lines) + 1, at(400.2), "end", None))
    return rows


def metrics(spark, rows):
    return {r["request_id"]: r.asDict() for r in st.request_metrics(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_worked_case(spark):
    m = metrics(spark, request_rows())["r/1/1/1"]
    assert m["text"] == "ABC"
    assert (m["ttft_ms"], m["client_decode_ms"], m["wall_ms"]) == (120, 279, 400)
    assert m["tokens_predicted"] == 3 and m["tokens_evaluated"] == 0
    assert m["stop_type"] == "length" and m["truncated"] is True
    assert m["malformed_chunks"] == 0


def test_markers_only(spark):
    rows = [("r", "q", 0, at(0), "start", None), ("r", "q", 1, at(400.2), "end", None)]
    m = metrics(spark, rows)["q"]
    assert m["text"] == "" and m["wall_ms"] == 400 and m["ttft_ms"] == 0
    assert m["stop_type"] == "unknown" and m["truncated"] is False and m["predicted_per_second"] == 0.0


def test_order_and_copies_do_not_matter(spark):
    rows = request_rows()
    shuffled = rows + rows[2:5]
    random.Random(7).shuffle(shuffled)
    assert metrics(spark, shuffled) == metrics(spark, rows)


def test_malformed_and_foreign_lines(spark):
    rows = request_rows("m/1/1/1")
    # Made-up faults: a truncated JSON payload and an error body without prefix.
    rows.insert(3, ("r", "m/1/1/1", 100, at(130), "line", 'data: {"choices":[{"delta":{"content":"Z'))
    rows.insert(3, ("r", "m/1/1/1", 101, at(131), "line", '{"error":{"code":503}}'))
    m = metrics(spark, rows)["m/1/1/1"]
    assert m["malformed_chunks"] == 1
    bad = st.malformed_requests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(b["malformed_chunks"], b["foreign_lines"], b["no_end"]) for b in bad] == [(1, 1, False)]


def test_latency_law_on_recorded_streams(spark, sf001):
    df = st.request_metrics(spark.read.parquet(f"{sf001}/token_stream.parquet"))
    bad = df.where("ttft_ms > 0 AND NOT (wall_ms - ttft_ms - client_decode_ms BETWEEN 0 AND 1)").count()
    assert bad == 0


def test_decode_one_row_per_distinct_row(spark, sf001):
    stream = spark.read.parquet(f"{sf001}/token_stream.parquet")
    assert st.decode_stream_lines(stream).count() == stream.distinct().count()


def test_throughput_timeline_against_plain_python(spark):
    # Made-up requests: two finishing in the same minute, one a minute later,
    # a warm-up, one without an end marker and a redelivered copy.
    rows = []
    for rid, end_ms in (("r/1/1/1", 400.2), ("r/1/2/1", 30_000), ("r/1/3/1", 75_000), ("r/warmup-1/0/1", 500)):
        rows += [(r[0], rid, r[2], r[3] if r[4] != "end" else at(end_ms), r[4], r[5]) for r in request_rows(rid)]
    rows += [r for r in request_rows("r/2/1/1") if r[4] != "end"]
    rows.append(rows[3])
    got = {
        (r["minute"].replace(tzinfo=None), r["requests"], r["tokens"])
        for r in st.throughput_timeline(st.fold_responses(spark.createDataFrame(rows, SCHEMA))).collect()
    }
    expected = {}
    for rid, end_ms in (("r/1/1/1", 400.2), ("r/1/2/1", 30_000), ("r/1/3/1", 75_000)):
        minute = at(end_ms).replace(second=0, microsecond=0, tzinfo=None)
        n, tokens = expected.get(minute, (0, 0))
        expected[minute] = (n + 1, tokens + 3)
    assert got == {(m, n, t) for m, (n, t) in expected.items()}


def test_more_rows_are_folded_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(st, "TASK_ROWS", 50)
    rows = spark.range(1000).selectExpr("concat('r', id % 100) AS request_id", "id AS seq")
    assert st.distinct_stream_rows(rows).rdd.getNumPartitions() == 20
    assert st.distinct_stream_rows(rows.union(rows)).count() == 1000


def test_few_rows_are_dealt_by_their_number_too(spark, monkeypatch):
    monkeypatch.setattr(st, "TASK_ROWS", 200)
    rows = spark.range(1000).selectExpr("concat('r', id % 100) AS request_id", "id AS seq")
    assert st.distinct_stream_rows(rows).rdd.getNumPartitions() == 5
    assert st.distinct_stream_rows(rows.limit(0)).count() == 0


def test_copies_are_dropped_in_passing(spark, capsys):
    """Rows are not put together anew from aggregates; rows without ``seq`` count as copies of each other."""
    rows = spark.createDataFrame([("r", i, "x") for i in (2, 1, 2, None, None)] + [("s", 2, "x"), (None, 2, "x")], "request_id string, seq long, line string")
    found = st.distinct_stream_rows(rows)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, rows.distinct().collect()))
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_white_space_around_a_payload_is_removed(spark):
    lines = ["data: {} ", "data:\t {}\n", "data: \x0b[DONE]\r ", "data:", "data: \n ", None]
    rest = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").select("i", chunks.after_prefix(F.col("line")).alias("rest"))
    assert [r[1] for r in sorted(rest.select("i", chunks.data_payload(F.col("rest"))).collect())] == [x and x[5:].strip() for x in lines]
