"""Label rules that turn raw model file names and codes into report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model family labels, in rule order: the first matching rule wins.
LLAMA_FAMILY = "LLama3.1"
DEEPSEEK_FAMILY = "DeepseekV3.2"
GRANITE_FAMILY = "Granite4.1"
FAMILIES = [LLAMA_FAMILY, DEEPSEEK_FAMILY, GRANITE_FAMILY]

# Prompt length categories in report order, with their chart labels.
LENGTHS = ["short", "medium", "long"]
LENGTH_LABELS = {"short": "Short", "medium": "Medium", "long": "Long"}

# Inference engine names in report order.
ENGINES = ["vanilla", "turboquant"]


def model_family(model: Column) -> Column:
    """Family of a model file name: 'Llama' (case-sensitive), then 'DeepSeek' or
    'Qwen3' (case-sensitive), then 'granite' in any case; otherwise the name."""
    return (
        F.when(model.contains("Llama"), F.lit(LLAMA_FAMILY))
        .when(model.contains("DeepSeek") | model.contains("Qwen3"), F.lit(DEEPSEEK_FAMILY))
        .when(F.lower(model).contains("granite"), F.lit(GRANITE_FAMILY))
        .otherwise(model)
    )


def capitalise(col: Column) -> Column:
    """Upper-case the first character and lower-case the rest (one word, unlike initcap)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def prompt_label(length: Column) -> Column:
    """Chart label of a prompt length code; NULL for anything unlisted."""
    expr = F.lit(None).cast("string")
    for code in reversed(LENGTHS):
        expr = F.when(length == code, F.lit(LENGTH_LABELS[code])).otherwise(expr)
    return expr


def domain_rank(col: Column, values: list) -> Column:
    """1-based position of the value in a listed domain, 0 when absent."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), col).cast("int")


def engine_from_flag(turbo: Column) -> Column:
    """Engine name from a run's TRUE/FALSE build flag."""
    return F.when(turbo == "TRUE", F.lit("turboquant")).otherwise(F.lit("vanilla"))
