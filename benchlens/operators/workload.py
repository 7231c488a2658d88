"""Sweeps to runs, runs to requests: the planned workload of a benchmark.

A sweep lists values for each parameter; its runs are the cross product of
those lists. A run asks every prompt of one length category, ``trials`` times,
with ``concurrency`` simultaneous copies per wave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlens.functions.labels import LENGTHS, domain_rank, engine_from_flag
from benchlens.functions.numeric import floor_div

ALL_CATEGORIES = "__all__"
UNKNOWN_LENGTH = "unknown"

# Sampling settings sent with every request body.
SAMPLING = {"temperature": 0.7, "top_p": 0.9, "top_k": 40, "min_p": 0.05}

# Trials are generated in blocks of this many, so a long soak sweep spreads
# over many tasks instead of one.
TRIAL_BLOCK = 1024

RUN_COLUMNS = ["run_name", "model", "n", "t", "trials", "max_tokens", "turbo", "prompt_length", "concurrency"]
REQUEST_COLUMNS = RUN_COLUMNS + ["request_id", "trial", "prompt_id", "replica", "prompt", "body"]


def category_order(category):
    """Sort key of a category: short, medium, long first, then the rest by name."""
    rank = domain_rank(category, LENGTHS)
    return F.when(rank > 0, rank).otherwise(F.lit(len(LENGTHS) + 1))


def load_prompts(prompt_sets: DataFrame) -> DataFrame:
    """One row per prompt with its category's 0-based rank within the catalogue."""
    categories = prompt_sets.select("catalog", "category").distinct()
    ranked = categories.withColumn(
        "category_idx",
        (F.row_number().over(Window.partitionBy("catalog").orderBy(category_order(F.col("category")), "category")) - 1).cast("int"),
    )
    return prompt_sets.join(ranked, ["catalog", "category"]).select(
        "catalog", "category", "category_idx", F.col("position").cast("int").alias("position"), "prompt"
    )


#: Positions of a category that one task numbers.
NUMBERED_POSITIONS = 10_000


def with_running_number(prompts: DataFrame, group: list, order: list) -> DataFrame:
    """``prompts`` with ``prompt_id``, counting from 1 within ``group`` by ``order`` and then by position.

    Categories are numbered in pieces of ``NUMBERED_POSITIONS`` positions. Only the
    sizes of the pieces are added up in one place, so no task holds the prompts
    of a whole category.
    """
    pieces = prompts.withColumn("_piece", floor_div(F.col("position").cast("long"), NUMBERED_POSITIONS))
    keys = [*group, *order, "_piece"]
    earlier = Window.partitionBy(*group).orderBy(*order, "_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(*keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
    return pieces.withColumn("_own", own).join(starts, keys).withColumn("prompt_id", (F.col("_start") + F.col("_own")).cast("int"))


def number_prompts(prompt_sets: DataFrame, catalog: str | None = None, length: str | None = None) -> DataFrame:
    """Prompts of one category numbered from 1 in position order.

    With ``catalog``/``length`` unset every (catalog, category) pair is
    numbered. ``length='__all__'`` numbers a whole catalogue over its
    categories in order, with prompt length ``unknown``. An unknown category
    raises ``ValueError``.
    """
    prompts = prompt_sets
    if catalog is not None:
        prompts = prompts.where(F.col("catalog") == catalog)
    if length == ALL_CATEGORIES:
        ranked = prompts.withColumn("_rank", category_order(F.col("category")))
        numbered, prompt_length = with_running_number(ranked, ["catalog"], ["_rank", "category"]), F.lit(UNKNOWN_LENGTH)
    else:
        if length is not None:
            prompts = prompts.where(F.col("category") == length)
            if prompts.select("category").limit(1).count() == 0:
                raise ValueError(f"prompt category {length!r} not in catalogue {catalog!r}")
        numbered, prompt_length = with_running_number(prompts, ["catalog", "category"], []), F.col("category")
    return numbered.select("catalog", prompt_length.alias("prompt_length"), "prompt_id", F.col("position").cast("int").alias("position"), "prompt")


def sweep_grid(sweeps: DataFrame) -> DataFrame:
    """Runs of every sweep: one row per combination of its listed values."""
    model = F.col("model_file")
    stripped = F.when(model.endswith(".gguf"), F.expr("substring(model_file, 1, length(model_file) - 5)")).otherwise(model)
    has_levels = F.col("concurrency").isNotNull()
    grid = (
        sweeps.select(
            "sweep_id", "catalog", "turbo",
            F.explode("models").alias("model_file"), "nodes", "threads", "trials", "max_tokens", "lengths",
            has_levels.alias("has_levels"),
            F.when(has_levels, F.col("concurrency")).otherwise(F.array(F.lit(1))).alias("levels"),
        )
        .select("*", F.explode("nodes").alias("n"))
        .select("*", F.explode("threads").alias("t"))
        .select("*", F.explode("trials").alias("trial_count"))
        .select("*", F.explode("max_tokens").alias("mt"))
        .select("*", F.explode("lengths").alias("prompt_length"))
        .select("*", F.explode("levels").alias("c"))
    )
    turbo = F.when(F.col("turbo"), F.lit("TRUE")).otherwise(F.lit("FALSE"))
    grid = grid.select(
        "sweep_id", stripped.alias("model"), F.col("n").cast("int").alias("n"), F.col("t").cast("int").alias("t"),
        F.col("trial_count").cast("int").alias("trials"), F.col("mt").cast("int").alias("max_tokens"),
        turbo.alias("turbo"), "prompt_length", F.col("c").cast("int").alias("concurrency"), "catalog", "has_levels",
    )
    run_name = F.concat(
        F.col("model"), F.lit("__n"), F.col("n").cast("string"), F.lit("__t"), F.col("t").cast("string"),
        F.lit("__tr"), F.col("trials").cast("string"), F.lit("__mt"), F.col("max_tokens").cast("string"),
        F.lit("__tq"), F.col("turbo"), F.lit("__"), F.col("prompt_length"),
        F.when(F.col("has_levels"), F.concat(F.lit("__c"), F.col("concurrency").cast("string"))).otherwise(F.lit("")),
    )
    return grid.select(
        "sweep_id", run_name.alias("run_name"), "model", "n", "t", "trials", "max_tokens", "turbo",
        "prompt_length", "concurrency", "catalog",
    )


def runs_missing_category(runs: DataFrame, numbered: DataFrame) -> DataFrame:
    """Runs whose prompt length names no category of their catalogue."""
    known = numbered.select("catalog", "prompt_length").distinct()
    plain = runs.where(F.col("prompt_length") != ALL_CATEGORIES)
    return plain.join(known, ["catalog", "prompt_length"], "left_anti").select("run_name", "catalog", "prompt_length")


def expand_requests(runs: DataFrame, numbered: DataFrame, partitions: int) -> DataFrame:
    """Request workload: each run x trial x its category's prompts x concurrency replica.

    ``numbered`` is :func:`number_prompts` over every pair (and, for runs of
    length ``__all__``, the whole-catalogue numbering). Trials are first
    expanded in blocks and spread over ``partitions`` tasks, then expanded
    within each block, so no single task generates a whole soak run.
    """
    keyed = runs.where((F.col("trials") >= 1) & (F.col("concurrency") >= 1)).withColumn(
        "prompt_key", F.when(F.col("prompt_length") == ALL_CATEGORIES, F.lit(UNKNOWN_LENGTH)).otherwise(F.col("prompt_length"))
    )
    with_prompts = keyed.join(
        numbered.select("catalog", F.col("prompt_length").alias("prompt_key"), "prompt_id", "prompt"),
        ["catalog", "prompt_key"],
    )
    blocks = with_prompts.select(
        "*", F.explode(F.sequence(F.lit(0), ((F.col("trials") - 1) / TRIAL_BLOCK).cast("int"))).alias("block")
    ).repartition(partitions, "run_name", "prompt_id", "block")
    first = F.col("block") * TRIAL_BLOCK + 1
    last = F.least(F.col("trials"), (F.col("block") + 1) * TRIAL_BLOCK)
    expanded = blocks.select(
        "*", F.explode(F.sequence(first, last)).alias("trial")
    ).select("*", F.explode(F.sequence(F.lit(1), F.col("concurrency"))).alias("replica"))
    request_id = F.concat_ws(
        "/", F.col("run_name"), F.col("trial").cast("string"), F.col("prompt_id").cast("string"), F.col("replica").cast("string")
    )
    body = F.to_json(
        F.struct(
            F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages"),
            F.col("max_tokens").alias("max_tokens"),
            F.lit(True).alias("stream"),
            *[F.lit(v).alias(k) for k, v in SAMPLING.items()],
        )
    )
    return expanded.select(
        *RUN_COLUMNS, request_id.alias("request_id"), F.col("trial").cast("int").alias("trial"),
        "prompt_id", F.col("replica").cast("int").alias("replica"), "prompt", body.alias("body"),
    )


# A planned request id: run name, then trial, prompt id and replica as plain
# decimals counted from 1, separated by '/'.
REQUEST_ID_PATTERN = r"^(.+)/([1-9][0-9]{0,9})/([1-9][0-9]{0,9})/([1-9][0-9]{0,9})$"


def run_plans(runs: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per planned run name: its tags and the number of prompts it asks.

    A run plans ``trials * prompts * concurrency`` requests whose ids are
    ``run_name/trial/prompt_id/replica`` with every part in ``1..limit``.
    Prompt ids are numbered from 1 without gaps, so the prompt count is the
    largest id; a run name planned under several catalogues asks the union of
    their ids, that is the largest count. Runs without trials, replicas or
    prompts plan nothing and are absent. The table has one row per run, not
    per request, so it stays small however long the runs are.
    """
    keyed = runs.where((F.col("trials") >= 1) & (F.col("concurrency") >= 1)).withColumn(
        "prompt_key", F.when(F.col("prompt_length") == ALL_CATEGORIES, F.lit(UNKNOWN_LENGTH)).otherwise(F.col("prompt_length"))
    )
    counts = numbered.groupBy("catalog", F.col("prompt_length").alias("prompt_key")).agg(F.max("prompt_id").alias("prompts"))
    return keyed.join(counts, ["catalog", "prompt_key"]).groupBy(*RUN_COLUMNS).agg(F.max("prompts").cast("int").alias("prompts"))


def planned_count():
    """Requests planned for a run of :func:`run_plans`."""
    return F.col("trials").cast("long") * F.col("prompts") * F.col("concurrency")


def planned_ids(ids: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows of ``ids`` whose ``request_id`` is a planned request, with its run's tags.

    Equal to an inner join with :func:`expand_requests` on ``request_id``
    (one row per input row; a ``run_name`` of the input is replaced by the
    planned run's), but the id is parsed and checked against its
    run's limits instead of generating the workload: the cost follows the
    recorded requests, not the planned ones.
    """
    rid = F.col("request_id")
    parts = [F.regexp_extract(rid, REQUEST_ID_PATTERN, i) for i in range(1, 5)]
    parsed = ids.where(rid.rlike(REQUEST_ID_PATTERN)).select(
        "*", parts[0].alias("_run"), parts[1].cast("long").alias("_trial"),
        parts[2].cast("long").alias("_prompt"), parts[3].cast("long").alias("_replica"),
    )
    ok = (
        (F.col("_trial") <= F.col("trials")) & (F.col("_prompt") <= F.col("prompts"))
        & (F.col("_replica") <= F.col("concurrency"))
    )
    runs = plans.withColumnRenamed("run_name", "_run")
    return parsed.join(runs, "_run").where(ok).select(
        *[F.col(c) for c in ids.columns if c != "run_name"], F.col("_run").alias("run_name"),
        *[c for c in plans.columns if c not in ("run_name", "prompts")],
        F.col("_trial").cast("int").alias("trial"), F.col("_prompt").cast("int").alias("prompt_id"),
        F.col("_replica").cast("int").alias("replica"),
    )


def expand_ids(plans: DataFrame, partitions: int) -> DataFrame:
    """Ids of every planned request, one row each, without prompt text or bodies.

    Generated from :func:`run_plans` (one row per run), so no request appears
    twice and nothing needs de-duplicating. Trials are spread in blocks over
    ``partitions`` tasks as in :func:`expand_requests`.
    """
    blocks = plans.select(
        "run_name", "trials", "prompts", "concurrency",
        F.explode(F.sequence(F.lit(0), ((F.col("trials") - 1) / TRIAL_BLOCK).cast("int"))).alias("block"),
    ).repartition(partitions, "run_name", "block")
    first = F.col("block") * TRIAL_BLOCK + 1
    last = F.least(F.col("trials"), (F.col("block") + 1) * TRIAL_BLOCK)
    expanded = (
        blocks.select("*", F.explode(F.sequence(first, last)).alias("trial"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("prompts"))).alias("prompt_id"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("concurrency"))).alias("replica"))
    )
    request_id = F.concat_ws(
        "/", F.col("run_name"), F.col("trial").cast("string"), F.col("prompt_id").cast("string"), F.col("replica").cast("string")
    )
    return expanded.select(
        "run_name", request_id.alias("request_id"), F.col("trial").cast("int").alias("trial"),
        F.col("prompt_id").cast("int").alias("prompt_id"), F.col("replica").cast("int").alias("replica"),
    )


def run_prompts(runs: DataFrame, numbered: DataFrame) -> DataFrame:
    """The prompt text of each (run, prompt id): one row per pair.

    A run name planned under several catalogues takes the prompt of the
    first catalogue by name. Sized by runs times prompts, not by trials or
    replicas.
    """
    keyed = runs.select(
        "run_name", "catalog",
        F.when(F.col("prompt_length") == ALL_CATEGORIES, F.lit(UNKNOWN_LENGTH)).otherwise(F.col("prompt_length")).alias("prompt_key"),
    ).distinct()
    pairs = keyed.join(numbered.select("catalog", F.col("prompt_length").alias("prompt_key"), "prompt_id", "prompt"),
                       ["catalog", "prompt_key"])
    first = Window.partitionBy("run_name", "prompt_id").orderBy("catalog", "prompt")
    return pairs.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").select("run_name", "prompt_id", "prompt")


def tag_measurements(metrics: DataFrame, plans: DataFrame, keep: tuple = ()) -> DataFrame:
    """Workload tags of measured requests; warm-ups, unplanned and malformed requests fall out.

    ``plans`` is :func:`run_plans`; a measured request is kept when its id is
    a planned request id (see :func:`planned_ids`). Columns of ``metrics``
    named in ``keep`` are carried through after the tags.
    """
    clean = metrics.where(F.col("malformed_chunks") == 0).select("request_id", *keep)
    return planned_ids(clean, plans).select(
        "request_id", "run_name", "trial", "prompt_id", "concurrency", "n", "model",
        engine_from_flag(F.col("turbo")).alias("engine"), "prompt_length", *keep,
    )
