"""Schema and expressions for server-sent-event chunks of a streamed completion."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from benchlens.functions.numeric import strip_ws

# Server timing fields of the final chunk: three token counts, then six timings.
TIMING_COUNTS = ["predicted_n", "prompt_n", "cache_n"]
TIMING_VALUES = [
    "prompt_ms",
    "prompt_per_token_ms",
    "prompt_per_second",
    "predicted_ms",
    "predicted_per_token_ms",
    "predicted_per_second",
]
TIMING_FIELDS = TIMING_COUNTS + TIMING_VALUES

# Only the fields the measurements read; the JSON parser skips everything else.
CHUNK_SCHEMA = (
    "choices array<struct<delta: struct<content: string, reasoning_content: string>,"
    " finish_reason: string>>, timings struct<"
    + ", ".join(f"{f}: bigint" for f in TIMING_COUNTS)
    + ", "
    + ", ".join(f"{f}: double" for f in TIMING_VALUES)
    + ">"
)

DATA_PREFIX = "data:"
DONE_PAYLOAD = "[DONE]"


def after_prefix(line: Column) -> Column:
    """Text after the ``data:`` prefix without the blanks around it.

    The prefix is cut off as bytes: cut as text, all characters of the line would be counted.
    """
    return F.trim(F.substring(line.cast("binary"), len(DATA_PREFIX) + 1, 1 << 30).cast("string"))


def data_payload(rest: Column) -> Column:
    """The result of :func:`after_prefix` with white space of any kind around it removed.

    Only texts that still begin or end with some are searched for it, as that costs as much as parsing them.
    """
    white = [side(F.lit(c)) for side in (rest.startswith, rest.endswith) for c in "\t\n\x0b\f\r"]
    return F.when(reduce(or_, white), strip_ws(rest)).otherwise(rest)


def is_json_object(payload: Column) -> Column:
    """True when the payload parses as a JSON object (``{}`` included)."""
    return F.coalesce(F.json_object_keys(payload).isNotNull(), F.lit(False))


#: Field of a parsed chunk that holds the payload if the parser found fault with it.
FAULTY = "_faulty"


def parse_chunk(payload: Column) -> Column:
    """Parse a chunk payload into the fixed chunk struct and the field ``FAULTY``."""
    return F.from_json(payload, f"struct<{CHUNK_SCHEMA}, {FAULTY}: string>", {"columnNameOfCorruptRecord": FAULTY})


def is_chunk(payload: Column, parsed: Column) -> Column:
    """Whether the payload is a JSON object.

    The parser also finds fault with objects whose fields have other types than
    expected, so only the payloads that it rejects are looked at again.
    """
    return parsed.isNotNull() & F.when(parsed[FAULTY].isNull(), F.lit(True)).otherwise(is_json_object(payload))
