"""Recorded token streams to per-request measurements.

A token stream table holds, per request, a ``start`` marker, the raw
server-sent-event lines as received and an ``end`` marker, ordered by ``seq``.
Rows may be redelivered (identical copies) or stored out of order, so every
fold orders by ``seq`` explicitly and counts each ``(request_id, seq)`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlens.functions.chunks import (
    DATA_PREFIX,
    DONE_PAYLOAD,
    TIMING_FIELDS,
    TIMING_VALUES,
    after_prefix,
    data_payload,
    is_chunk,
    parse_chunk,
)
from benchlens.functions.numeric import floor_div

CHUNK_COLUMNS = [
    "run_name", "request_id", "seq", "ts", "kind", "is_data", "is_done", "malformed",
    "reasoning", "content", "finish_reason", "has_timings",
] + TIMING_FIELDS


#: Stream rows that a task sorts and folds, some tens of megabytes.
TASK_ROWS = 50_000


def by_request(stream: DataFrame) -> DataFrame:
    """Stream rows dealt by ``request_id``, to more tasks the more rows there are.

    The number is fixed, as Spark would else merge small partitions to about one
    task for each core, and all cores would wait for the few left over.
    """
    return stream.repartition(max(1, -(-stream.count() // TASK_ROWS)), "request_id")


def distinct_stream_rows(stream: DataFrame) -> DataFrame:
    """One row per ``(request_id, seq)``: redelivered copies collapse.

    Hash-partitioning on ``request_id`` first lets the de-duplication and any
    later per-request fold share a single shuffle. Copies lie side by side in the
    order of ``seq``, so rows pass through without being put together anew.
    """
    place = Window.partitionBy("request_id").orderBy("seq")
    first = F.row_number().over(place) == F.rank().over(place)
    return by_request(stream).select("*", first.alias("_first")).where("_first").drop("_first")


def decode_lines(stream: DataFrame, keep_line: bool = False) -> DataFrame:
    """Decode each stream row into chunk fields (row-local, no shuffle).

    The payload is parsed once per row in its own projection; the fields are
    then read from that struct, so the JSON parser never runs per field.
    """
    line = F.col("line")
    is_line = F.col("kind") == "line"
    is_data = F.coalesce(line.startswith(DATA_PREFIX), F.lit(False))
    carried = ["run_name", "request_id", "seq", "ts", "kind", *(["line"] if keep_line else []), "_is_line", "_is_data"]
    stage = stream.select(
        "*", is_line.alias("_is_line"), is_data.alias("_is_data"), after_prefix(line).alias("_rest"),
    ).select(*carried, data_payload(F.col("_rest")).alias("_payload")).select(
        "*",
        (F.col("_is_data") & (F.col("_payload") == DONE_PAYLOAD)).alias("_is_done"),
    ).select(
        "*",
        (F.col("_is_data") & ~F.col("_is_done")).alias("_json_chunk"),
    ).select("*", F.when(F.col("_json_chunk"), parse_chunk(F.col("_payload"))).alias("_parsed")).select(
        "*", (F.col("_json_chunk") & is_chunk(F.col("_payload"), F.col("_parsed"))).alias("_valid"),
    ).select("*", F.when(F.col("_valid"), F.col("_parsed")).alias("_chunk"))
    chunk = F.col("_chunk")
    first = F.get(chunk["choices"], 0)
    timings = chunk["timings"]

    def on_line(col):
        return F.when(F.col("_is_line"), col)

    cols = [
        "run_name", "request_id", "seq", "ts", "kind",
        on_line(F.col("_is_data")).alias("is_data"),
        on_line(F.col("_is_done")).alias("is_done"),
        on_line(F.col("_json_chunk") & ~F.col("_valid")).alias("malformed"),
        on_line(first["delta"]["reasoning_content"]).alias("reasoning"),
        on_line(first["delta"]["content"]).alias("content"),
        on_line(first["finish_reason"]).alias("finish_reason"),
        on_line(F.coalesce(timings.isNotNull(), F.lit(False))).alias("has_timings"),
    ]
    cols += [on_line(timings[f]).alias(f) for f in TIMING_FIELDS]
    if keep_line:
        cols.append("line")
    return stage.select(*cols)


def decode_stream_lines(stream: DataFrame) -> DataFrame:
    """Chunk table: one row per distinct stream row with its decoded payload fields.

    Copies are removed in the shuffle by ``request_id`` and lines are decoded
    after it, in as many tasks as there are shuffle partitions.
    """
    return decode_lines(distinct_stream_rows(stream)).select(*CHUNK_COLUMNS)


def _fold(chunks: DataFrame) -> DataFrame:
    has_reasoning = F.coalesce(F.col("reasoning") != "", F.lit(False))
    has_content = F.coalesce(F.col("content") != "", F.lit(False))
    has_piece = has_reasoning | has_content
    piece = F.concat(
        F.when(has_reasoning, F.col("reasoning")).otherwise(F.lit("")),
        F.when(has_content, F.col("content")).otherwise(F.lit("")),
    )
    timings = F.struct(*[F.col(f) for f in TIMING_FIELDS])
    has_reason = F.coalesce(F.col("finish_reason") != "", F.lit(False))
    pieces = F.array_sort(F.collect_list(F.when(has_piece, F.struct(F.col("seq"), piece.alias("piece")))))
    folded = chunks.groupBy("request_id").agg(
        F.min("run_name").alias("run_name"),
        F.min(F.when(F.col("kind") == "start", F.col("ts"))).alias("start_ts"),
        F.min_by(F.col("ts"), F.when(has_piece, F.col("seq"))).alias("first_token_ts"),
        F.max(F.when(F.col("kind") == "end", F.col("ts"))).alias("end_ts"),
        F.array_join(F.transform(pieces, lambda x: x["piece"]), "").alias("text"),
        F.coalesce(F.max_by(F.col("finish_reason"), F.when(has_reason, F.col("seq"))), F.lit("unknown")).alias("stop_type"),
        F.count(F.when(F.col("malformed"), F.lit(1))).alias("malformed_chunks"),
        F.max_by(timings, F.when(F.col("has_timings"), F.col("seq"))).alias("timings"),
    )
    return folded.select(
        "run_name", "request_id", "start_ts", "first_token_ts", "end_ts", "text", "stop_type",
        "malformed_chunks", *[F.col("timings")[f].alias(f) for f in TIMING_FIELDS],
    )


def fold_responses(stream: DataFrame) -> DataFrame:
    """Per request: marker and first-token times, ordered text, last timings, stop reason.

    Takes the raw stream table. One shuffle by ``request_id`` carries the raw
    rows (six narrow columns, the JSON line compressing well); copies are
    removed, lines decoded and the fold run after it. Decoding after the
    shuffle spreads the JSON parsing over the shuffle partitions, which are
    sized to the data, instead of over however many row groups the scan has;
    a decoded row (nineteen mostly-null fields) is about as wide as a raw one.
    """
    return _fold(decode_lines(distinct_stream_rows(stream)))


def _elapsed_ms(later, earlier):
    return floor_div(F.unix_micros(later) - F.unix_micros(earlier), 1000)


def _zero():
    return F.lit(0).cast("long")


_COUNT_NAMES = {"predicted_n": "tokens_predicted", "prompt_n": "tokens_evaluated", "cache_n": "tokens_cached"}


def _latency_columns():
    first = F.col("first_token_ts")
    return [
        F.when(first.isNull(), _zero()).otherwise(_elapsed_ms(first, F.col("start_ts"))).alias("ttft_ms"),
        F.when(first.isNull(), _zero()).otherwise(_elapsed_ms(F.col("end_ts"), first)).alias("client_decode_ms"),
        _elapsed_ms(F.col("end_ts"), F.col("start_ts")).alias("wall_ms"),
    ]


def _count_columns():
    return [F.coalesce(F.col(src), _zero()).alias(dst) for src, dst in _COUNT_NAMES.items()]


def _timing_columns():
    return [F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in TIMING_VALUES]


def _stop_columns():
    return [F.col("stop_type"), (F.col("stop_type") == "length").alias("truncated")]


def request_latency(folded: DataFrame) -> DataFrame:
    """Client latencies in whole milliseconds, each truncated separately.

    With no first token, time to first token and decode time are 0; a missing
    marker leaves the figures that need it NULL.
    """
    return folded.select("request_id", *_latency_columns())


def server_metrics(folded: DataFrame) -> DataFrame:
    """Server token counts and timings of the last timings object; absent values are 0."""
    return folded.select("request_id", *_count_columns(), *_stop_columns(), *_timing_columns())


REQUEST_METRIC_COLUMNS = [
    "run_name", "request_id", "text", "ttft_ms", "client_decode_ms", "wall_ms",
    "tokens_predicted", "tokens_evaluated", "tokens_cached", "stop_type", "truncated",
] + TIMING_VALUES + ["malformed_chunks"]


def request_metrics_from_fold(folded: DataFrame, keep: tuple = ()) -> DataFrame:
    """Latencies and server metrics side by side, computed row-locally from the fold.

    Columns named in ``keep`` are carried through after the metrics.
    """
    return folded.select(
        "run_name", "request_id", "text", *_latency_columns(), *_count_columns(),
        *_stop_columns(), *_timing_columns(), "malformed_chunks", *keep,
    )


def request_metrics(stream: DataFrame) -> DataFrame:
    """Batch measure of every recorded request, warm-ups included."""
    return request_metrics_from_fold(fold_responses(stream))


def malformed_requests(stream: DataFrame) -> DataFrame:
    """Requests whose stream holds unparsable data lines or foreign lines, or lacks an end.

    Comment lines (starting with ``:``) and empty lines are not faults; a
    request whose only finding is missing timings is left out.
    """
    chunks = decode_lines(distinct_stream_rows(stream), keep_line=True)
    line = F.col("line")
    foreign = (
        (F.col("kind") == "line")
        & ~F.col("is_data")
        & F.coalesce(~line.startswith(":") & (line != ""), F.lit(False))
    )
    chunks = chunks.withColumn("foreign", foreign)
    per_request = chunks.groupBy("request_id").agg(
        F.min("run_name").alias("run_name"),
        F.count(F.when(F.col("malformed"), F.lit(1))).alias("malformed_chunks"),
        F.count(F.when(F.col("foreign"), F.lit(1))).alias("foreign_lines"),
        (F.count(F.when(F.col("kind") == "end", F.lit(1))) == 0).alias("no_end"),
        (F.count(F.when(F.col("has_timings"), F.lit(1))) == 0).alias("no_timings"),
    )
    return per_request.where(
        (F.col("malformed_chunks") > 0) | (F.col("foreign_lines") > 0) | F.col("no_end")
    ).select("run_name", "request_id", "malformed_chunks", "foreign_lines", "no_end", "no_timings")


def throughput_timeline(folded: DataFrame) -> DataFrame:
    """Per run and minute of completion: requests finished and tokens generated.

    Shows throughput drift over long soak runs. Takes the fold; requests
    without an end marker have not finished, and warm-up calls
    (``run/warmup-K/...``) are left out because their output is discarded.
    Tokens are the server's final ``predicted_n`` (0 when absent). One row per
    (run, minute) with at least one finished request; partial aggregation
    keeps the shuffle to one row per task, run and minute.
    """
    second_part = F.get(F.split(F.col("request_id"), "/", -1), 1)
    finished = folded.where(
        F.col("end_ts").isNotNull() & ~F.coalesce(second_part.startswith("warmup-"), F.lit(False))
    )
    per_minute = finished.groupBy("run_name", F.date_trunc("minute", F.col("end_ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.col("predicted_n"), F.lit(0).cast("long"))).alias("tokens"),
    )
    return per_minute.select("run_name", "minute", "requests", "tokens", (F.col("tokens") / 60.0).alias("tokens_per_second"))
