"""The run directory name grammar.

A run name is ``<model>__n<int>__t<int>__tr<int>__mt<int>__tq<TRUE|FALSE>__<length>``
with an optional ``__c<int>`` concurrency suffix. The model is the shortest
non-empty prefix that lets the rest match; it may itself contain ``__``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored, case-sensitive; (?s) lets a model name hold any character.
_BODY = r"(?s)^(.+?)__n([0-9]+)__t([0-9]+)__tr([0-9]+)__mt([0-9]+)__tq(TRUE|FALSE)__(short|medium|long)"
STRICT_PATTERN = _BODY + r"\z"
SUFFIX_PATTERN = _BODY + r"(?:__c([0-9]+))?\z"

# Build flag to the engine group name.
FLAG_GROUPS = {"TRUE": "turboquant", "FALSE": "vanilla"}

METADATA_COLUMNS = ["run_group", "model", "n", "t", "prompt_id", "concurrency"]


def name_pattern(allow_suffix: bool) -> str:
    return SUFFIX_PATTERN if allow_suffix else STRICT_PATTERN


def name_matches(name: Column, allow_suffix: bool) -> Column:
    return name.rlike(name_pattern(allow_suffix))


def name_part(name: Column, allow_suffix: bool, group: int) -> Column:
    return F.regexp_extract(name, name_pattern(allow_suffix), group)


def parsed_name_columns(name: Column, allow_suffix: bool) -> dict:
    """String metadata columns of a matching run name."""
    flag = name_part(name, allow_suffix, 6)
    length = name_part(name, allow_suffix, 7)
    if allow_suffix:
        suffix = name_part(name, allow_suffix, 8)
        concurrency = F.when(suffix == "", F.lit("1")).otherwise(suffix)
    else:
        concurrency = F.lit("1")
    return {
        "model": name_part(name, allow_suffix, 1),
        "n": name_part(name, allow_suffix, 2),
        "t": name_part(name, allow_suffix, 3),
        "run_group": F.when(flag == "TRUE", F.lit(FLAG_GROUPS["TRUE"])).otherwise(F.lit(FLAG_GROUPS["FALSE"])),
        "prompt_id": F.when(length == "short", F.lit("1"))
        .when(length == "medium", F.lit("2"))
        .otherwise(F.lit("3")),
        "concurrency": concurrency,
    }
