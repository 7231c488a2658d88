"""Node telemetry and process memory: decode raw readings, assign them to requests, fold.

Node readings are one shared log per run and node, about one per second. A
request sees every reading of its run taken between its start and end
markers; concurrent requests share readings. The interval assignment is an
equi-join on ``(run_name, time bucket)`` plus a range filter, so a run with
many requests never pairs every request with every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlens.functions.numeric import fixed1, floor_div, round_half_even, strip_ws
from benchlens.session import deal

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Sides of a node's log: a request's start comes before the readings of the same time, its end after them.
START, READING, END = 0, 1, 2

# Width of the time buckets used to pair readings with request spans.
BUCKET_SECONDS = 60

# Readings are chained to their predecessor within hour buckets; one summary
# row per (run, node, hour) carries the chain across buckets.
CHAIN_BUCKET_SECONDS = 3600

#: Readings, or pairs of a request and a reading, that a task sorts; the more there are, the more tasks share them.
TASK_READINGS = 250_000


def decode_node_samples(readings: DataFrame) -> DataFrame:
    """CPU percent and cumulative rx/tx byte counters of every reading.

    Local ``/proc/stat`` lines give ``(1 - idle / total) * 100`` over all
    counters, idle being the fourth; the figure is cumulative since boot. Local
    counters fall back to 0 separately for CPU and for the rx/tx pair. A remote
    line must hold exactly ``cpu rx tx``; any fault zeroes all three. Tokens
    are split once per row in their own projection.
    """
    return decode_node_counters(readings).drop("total", "idle")


def decode_node_counters(readings: DataFrame) -> DataFrame:
    """:func:`decode_node_samples` with the CPU counters behind the percentage.

    ``total`` and ``idle`` are jiffies since boot. They are NULL for remote
    readings, which report the percentage alone, and where no CPU line was read.
    """
    staged = readings.select(
        "run_name", "node", "node_idx", "ts", "source",
        F.split(strip_ws(F.col("line")), r"\s+").alias("_tok"),
        strip_ws(F.col("rx")).alias("_rx"), strip_ws(F.col("tx")).alias("_tx"),
    ).select(
        "*",
        F.transform(F.slice(F.col("_tok"), 2, F.size("_tok")), lambda x: F.when(x.rlike(INTEGER), x.try_cast("bigint"))).alias("_ints"),
    ).select(
        "*",
        F.aggregate(F.col("_ints"), F.lit(0).cast("long"), lambda acc, x: acc + x).alias("_total"),
        F.forall(F.col("_ints"), lambda x: x.isNotNull()).alias("_all_ints"),
    )
    tok, ints, total = F.col("_tok"), F.col("_ints"), F.col("_total")
    local_ok = F.coalesce((F.get(tok, 0) == "cpu") & (F.size(ints) >= 4) & F.col("_all_ints") & (total != 0), F.lit(False))
    local_cpu = F.when(
        local_ok, round_half_even((F.lit(1.0) - F.get(ints, 3).cast("double") / total.cast("double")) * 100, 1)
    ).otherwise(F.lit(0.0))
    counters_ok = F.coalesce(F.col("_rx").rlike(INTEGER) & F.col("_tx").rlike(INTEGER), F.lit(False))
    zero = F.lit(0).cast("long")
    local_rx = F.when(counters_ok, F.col("_rx").try_cast("bigint")).otherwise(zero)
    local_tx = F.when(counters_ok, F.col("_tx").try_cast("bigint")).otherwise(zero)
    remote_ok = F.coalesce(
        (F.size(tok) == 3)
        & F.get(tok, 0).rlike(DECIMAL)
        & F.get(tok, 1).rlike(INTEGER)
        & F.get(tok, 2).rlike(INTEGER)
        & F.get(tok, 1).try_cast("bigint").isNotNull()
        & F.get(tok, 2).try_cast("bigint").isNotNull(),
        F.lit(False),
    )
    remote = F.col("source") == "remote"
    cpu = F.when(remote, F.when(remote_ok, F.get(tok, 0).try_cast("double")).otherwise(F.lit(0.0))).otherwise(local_cpu)
    rx = F.when(remote, F.when(remote_ok, F.get(tok, 1).try_cast("bigint")).otherwise(zero)).otherwise(local_rx)
    tx = F.when(remote, F.when(remote_ok, F.get(tok, 2).try_cast("bigint")).otherwise(zero)).otherwise(local_tx)
    return staged.select(
        "run_name", "node", "node_idx", "ts",
        cpu.alias("cpu"), F.coalesce(rx, zero).alias("rx"), F.coalesce(tx, zero).alias("tx"),
        *[F.when((F.col("source") == "local") & local_ok, c).alias(name) for name, c in (("total", total), ("idle", F.get(ints, 3)))],
    )


def request_spans(folded: DataFrame) -> DataFrame:
    """``(run_name, request_id, start_ts, end_ts)`` of requests with both markers."""
    return folded.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        "run_name", "request_id", "start_ts", "end_ts"
    )


def _bucket(ts):
    return floor_div(F.unix_micros(ts), BUCKET_SECONDS * 1_000_000)


def spans_with_readings(spans: DataFrame, samples: DataFrame) -> DataFrame:
    """The rows of ``spans`` during which at least one of the readings was taken."""
    minutes = spans.withColumn("bucket", F.explode(F.sequence(_bucket(F.col("start_ts")), _bucket(F.col("end_ts"))))).alias("p")
    readings = samples.select("run_name", "ts", _bucket(F.col("ts")).alias("bucket")).alias("s")
    inside = (
        (F.col("p.run_name") == F.col("s.run_name")) & (F.col("p.bucket") == F.col("s.bucket"))
        & F.col("s.ts").between(F.col("p.start_ts"), F.col("p.end_ts"))
    )
    return minutes.join(readings, inside, "left_semi").drop("bucket")


def grouped_request_samples(spans: DataFrame, samples: DataFrame) -> DataFrame:
    """Per (request, node): the readings inside the request's closed span, sorted by time.

    Spans are exploded over the buckets they cover and readings fall in one
    bucket, so the join key ``(run_name, bucket)`` bounds each match set by the
    readings of one bucket. The per-(request, node) list is bounded by the
    request's duration. Requests that overlap share readings, so the pairs are
    counted first, by bucket, and dealt to as many tasks as they need.
    """
    spans_b = spans.select(
        "run_name", "request_id", "start_ts", "end_ts",
        F.explode(F.sequence(_bucket(F.col("start_ts")), _bucket(F.col("end_ts")))).alias("bucket"),
    )
    samples_b = samples.withColumn("bucket", _bucket(F.col("ts")))
    minute = ["run_name", "bucket"]
    counts = spans_b.groupBy(*minute).agg(F.count(F.lit(1)).alias("requests")).join(samples_b.groupBy(*minute).agg(F.count(F.lit(1)).alias("readings")), minute)
    tasks = -(-(counts.agg(F.sum(F.col("requests") * F.col("readings"))).first()[0] or 0) // TASK_READINGS)
    joined = deal(spans_b, tasks, *minute).join(deal(samples_b, tasks, *minute), minute).where(
        F.col("ts").between(F.col("start_ts"), F.col("end_ts"))
    )
    return deal(joined, tasks, "request_id").groupBy("request_id", "node", "node_idx").agg(
        F.array_sort(F.collect_list(F.struct("ts", "cpu", "rx", "tx"))).alias("samples")
    )


def samples_in_request(spans: DataFrame, samples: DataFrame) -> DataFrame:
    """Each reading inside a request's span, marked ``start``, ``loop`` or ``end`` per node."""
    grouped = grouped_request_samples(spans, samples)
    exploded = grouped.select(
        "request_id", "node", "node_idx", F.size("samples").alias("n"),
        F.posexplode("samples").alias("i", "s"),
    )
    phase = F.when(F.col("i") == 0, F.lit("start")).when(F.col("i") == F.col("n") - 1, F.lit("end")).otherwise(F.lit("loop"))
    return exploded.select(
        "request_id", "node", "node_idx", F.col("s.ts").alias("ts"), phase.alias("phase"),
        F.col("s.cpu").alias("cpu"), F.col("s.rx").alias("rx"), F.col("s.tx").alias("tx"),
    )


def node_usage(spans: DataFrame, samples: DataFrame) -> DataFrame:
    """Per request and node with at least one reading: CPU percent, rx and tx kilobytes.

    CPU is the mean of the readings between the first and the last one, traffic
    the difference between these two. No request meets its readings one by one:
    readings are counted and their CPU is added up along each node's log, and a
    request looks up the totals, and the readings next to it, at its start and
    its end. The log is cut into hours, so that a long run spreads over many
    tasks; one summary row for each hour carries totals and readings across. The
    readings are counted first, so that no task gets more of them in a larger log.
    """
    hour = floor_div(F.unix_micros(F.col("ts")), CHAIN_BUCKET_SECONDS * 1_000_000).alias("hour")
    reading = F.struct("ts", "cpu", "rx", "tx").alias("reading")
    edges = F.array(F.struct(F.col("start_ts").alias("ts"), F.lit(START).alias("side")), F.struct(F.col("end_ts").alias("ts"), F.lit(END).alias("side")))
    asked = spans.select("run_name", "request_id", F.explode(edges).alias("e")).join(run_nodes(samples), "run_name")
    log = samples.select("run_name", "node", "node_idx", "ts", F.lit(READING).alias("side"), reading).unionByName(
        asked.select("run_name", "node", "node_idx", "e.ts", "e.side", "request_id"), allowMissingColumns=True
    ).select("*", hour, _micro_percent(F.col("reading.cpu")).alias("cpu"))

    in_hour, node = ["run_name", "node", "hour"], ["run_name", "node"]
    log = deal(log, -(-samples.count() // TASK_READINGS), *in_hour)
    before = Window.partitionBy(*in_hour).orderBy("ts", "side", "reading").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*in_hour).orderBy(F.desc("ts"), F.desc("side"), F.desc("reading")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = log.select(
        "*", F.count("reading").over(before).alias("n"), F.sum("cpu").over(before).alias("total"),
        F.last("reading", True).over(before).alias("previous"), F.last("reading", True).over(after).alias("next"),
    ).where(F.col("side") != READING)

    earlier = Window.partitionBy(*node).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*node).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = log.groupBy(*in_hour).agg(F.count("reading").alias("n"), F.sum("cpu").alias("total"), F.min("reading").alias("first"), F.max("reading").alias("last"))
    carried = hours.select(
        *in_hour, F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("total_before"),
        F.last("last", True).over(earlier).alias("last_before"), F.last("first", True).over(later).alias("first_after"),
    )
    zero = F.lit(0).cast("long")
    edge = looked_up.join(carried, in_hour).select(
        "request_id", "node", "node_idx", "side",
        (F.col("n") + F.coalesce("n_before", zero)).alias("n"), (F.coalesce("total", zero) + F.coalesce("total_before", zero)).alias("total"),
        F.when(F.col("side") == START, F.coalesce("next", "first_after")).otherwise(F.coalesce("previous", "last_before")).alias("reading"),
    )

    def at(side: int, column: str):
        return F.max(F.when(F.col("side") == side, F.col(column)))

    both = edge.groupBy("request_id", "node", "node_idx").agg(
        (at(END, "n") - at(START, "n")).alias("n"), (at(END, "total") - at(START, "total")).alias("total"),
        at(START, "reading").alias("first"), at(END, "reading").alias("last"),
    ).where("n > 0")
    between = F.col("total") - _micro_percent(F.col("first.cpu")) - _micro_percent(F.col("last.cpu"))
    none = F.lit(0.0)

    def increase_kb(field: str):
        return F.when(F.col("n") > 1, round_half_even((F.col("last")[field] - F.col("first")[field]).cast("double") / 1024, 1)).otherwise(none)

    return both.select(
        "request_id", "node", "node_idx",
        F.when(F.col("n") > 2, round_half_even(between.cast("double") / 1e6 / (F.col("n") - 2), 1)).otherwise(none).alias("cpu_pct"),
        increase_kb("rx").alias("rx_kb"), increase_kb("tx").alias("tx_kb"),
    )


def _micro_percent(cpu):
    """CPU percent in millionths as a whole number, so that totals and their differences are exact."""
    return F.when(cpu.isNotNull(), F.round(F.least(F.greatest(cpu, F.lit(-1e6)), F.lit(1e6)) * 1e6).cast("long"))


def pack_node_usage(usage: DataFrame) -> DataFrame:
    """Per request: comma-joined CPU, rx and tx figures in node order, one decimal each."""
    ordered = F.array_sort(F.collect_list(F.struct("node_idx", "node", "cpu_pct", "rx_kb", "tx_kb")))
    grouped = usage.groupBy("request_id").agg(ordered.alias("u"))

    def joined(field):
        return F.array_join(F.transform(F.col("u"), lambda x: fixed1(x[field])), ",")

    return grouped.select(
        "request_id",
        joined("cpu_pct").alias("nodes_cpu_pct"),
        joined("rx_kb").alias("nodes_net_rx_kb"),
        joined("tx_kb").alias("nodes_net_tx_kb"),
    )


def run_nodes(readings: DataFrame) -> DataFrame:
    """Distinct ``(run_name, node, node_idx)`` seen in a run's node log."""
    return readings.select("run_name", "node", "node_idx").distinct()


def pack_request_nodes(requests: DataFrame, nodes: DataFrame, usage: DataFrame) -> DataFrame:
    """Node lists for each request over every node of its run; 0.0 where a node has no reading.

    ``requests`` needs ``request_id`` and ``run_name``. A run without node
    readings gets empty strings.
    """
    per_node = requests.select("request_id", "run_name").join(nodes, "run_name", "left").join(
        usage.select("request_id", "node", "cpu_pct", "rx_kb", "tx_kb"), ["request_id", "node"], "left"
    )
    entry = F.when(
        F.col("node").isNotNull(),
        F.struct("node_idx", "node", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("cpu_pct", "rx_kb", "tx_kb")]),
    )
    grouped = per_node.groupBy("request_id").agg(F.array_sort(F.collect_list(entry)).alias("u"))

    def joined(field):
        return F.array_join(F.transform(F.col("u"), lambda x: fixed1(x[field])), ",")

    return grouped.select(
        "request_id",
        joined("cpu_pct").alias("nodes_cpu_pct"),
        joined("rx_kb").alias("nodes_net_rx_kb"),
        joined("tx_kb").alias("nodes_net_tx_kb"),
    )


# First line starting with VmRSS, then horizontal white space and the kB figure.
VMRSS_PATTERN = r"(?m)^VmRSS\S*[ \t]+([0-9]+)(?=[ \t]|$)"


def decode_memory_samples(status: DataFrame) -> DataFrame:
    """Resident memory series ``(run_name, timestamp_ms, vmrss_kb)`` from status snapshots."""
    kb = F.regexp_extract(F.col("status_text"), VMRSS_PATTERN, 1)
    return status.select(
        "run_name",
        F.unix_millis(F.col("ts")).alias("timestamp_ms"),
        F.when(kb != "", kb.try_cast("bigint")).alias("vmrss_kb"),
    ).where(F.col("vmrss_kb").isNotNull())


def read_memory_samples(series: DataFrame) -> DataFrame:
    """Keep series rows whose timestamp and value are finite numbers; value as double."""
    kb = F.col("vmrss_kb").cast("string").try_cast("double")
    ts = F.col("timestamp_ms").cast("string").try_cast("long")
    return series.select("run_name", ts.alias("timestamp_ms"), kb.alias("vmrss_kb")).where(
        F.col("timestamp_ms").isNotNull()
        & F.col("vmrss_kb").isNotNull()
        & ~F.isnan("vmrss_kb")
        & (F.abs(F.col("vmrss_kb")) != float("inf"))
    )


def peak_memory(series: DataFrame) -> DataFrame:
    """Per run: ``max(0, max vmrss_kb) / 1024`` MB, half-even to one decimal."""
    kb = F.col("vmrss_kb").cast("double")
    clean = series.where(kb.isNotNull() & ~F.isnan(kb))
    return clean.groupBy("run_name").agg(
        round_half_even(F.greatest(F.max(kb), F.lit(0.0)) / 1024, 1).alias("peak_memory_mb")
    )


def attach_peak_memory(tagged: DataFrame, peaks: DataFrame) -> DataFrame:
    """Run peak on each request row; NULL for multi-node runs, 0.0 without samples."""
    return tagged.select("request_id", "run_name", "n").join(peaks, "run_name", "left").select(
        "request_id", "run_name", "n",
        F.when(F.col("n") > 1, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("peak_memory_mb"), F.lit(0.0)))
        .alias("peak_memory_mb"),
    )


def node_usage_by_phase(spans: DataFrame, samples: DataFrame) -> DataFrame:
    """Per run, node and phase: readings, mean CPU percent, and kilobytes received and sent.

    A reading is ``in_flight`` when its time lies inside a closed request span
    of its run (the ``(run_name, minute bucket)`` equi-join plus a range
    filter used by :func:`grouped_request_samples`), else ``idle``. Traffic is
    the increase of the cumulative counters since the node's previous reading,
    credited to the phase of the later reading; a node's first reading adds
    none. CPU use is the share of jiffies not idle among those that passed
    between readings, credited alike; it is NULL where no two readings have the
    jiffies ``total`` and ``idle``, as on remote nodes. Predecessors are found
    within hour buckets, and across buckets from one summary row per (run, node,
    hour), so no task holds a whole run. Traffic and jiffies fail separately: each
    is compared with the last reading that has it, and readings with neither are
    left out. Figures are rounded half-even to one decimal.
    """
    for name in {"total", "idle"} - set(samples.columns):
        samples = samples.withColumn(name, F.lit(None).cast("long"))
    samples = samples.where("rx > 0 or tx > 0 or total is not null")
    spans_b = spans.select(
        "run_name", "start_ts", "end_ts",
        F.explode(F.sequence(_bucket(F.col("start_ts")), _bucket(F.col("end_ts")))).alias("bucket"),
    )
    samples_b = samples.withColumn("bucket", _bucket(F.col("ts")))
    s, p = samples_b.alias("s"), spans_b.alias("p")
    busy = s.join(
        p,
        (F.col("s.run_name") == F.col("p.run_name")) & (F.col("s.bucket") == F.col("p.bucket"))
        & F.col("s.ts").between(F.col("p.start_ts"), F.col("p.end_ts")),
        "left_semi",
    ).select("run_name", "node", "ts").distinct().withColumn("busy", F.lit(True))
    hour = floor_div(F.unix_micros(F.col("ts")), CHAIN_BUCKET_SECONDS * 1_000_000)
    flagged = samples.join(busy, ["run_name", "node", "ts"], "left").select(
        "run_name", "node", "node_idx", "ts", hour.alias("hour"),
        F.when((F.col("rx") > 0) | (F.col("tx") > 0), F.struct("rx", "tx")).alias("net"),
        F.when(F.col("total").isNotNull(), F.struct("total", "idle")).alias("cpu"),
        F.when(F.col("busy"), F.lit("in_flight")).otherwise(F.lit("idle")).alias("phase"),
    )
    within = Window.partitionBy("run_name", "node", "hour").orderBy("ts", "net", "cpu").rowsBetween(Window.unboundedPreceding, -1)
    order = F.struct("ts", "net", "cpu")
    last = flagged.groupBy("run_name", "node", "hour").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("net", "cpu")]
    )
    across = Window.partitionBy("run_name", "node").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("run_name", "node", "hour", *[F.last(c, True).over(across).alias(f"carry_{c}") for c in ("net", "cpu")])
    chained = flagged.select(
        "*", *[F.last(c, True).over(within).alias(f"prev_{c}") for c in ("net", "cpu")]
    ).join(carried, ["run_name", "node", "hour"], "left")

    def increase(counters, field):
        return F.sum(F.col(counters)[field] - F.coalesce(f"prev_{counters}", f"carry_{counters}")[field]).alias(field)

    per_phase = chained.groupBy("run_name", "node", "phase").agg(
        F.min("node_idx").alias("node_idx"),
        F.count(F.lit(1)).alias("readings"),
        increase("net", "rx"), increase("net", "tx"), increase("cpu", "total"), increase("cpu", "idle"),
    )
    zero = F.lit(0.0)
    busy_share = F.lit(1.0) - F.col("idle").cast("double") / F.col("total").cast("double")
    return per_phase.select(
        "run_name", "node", "node_idx", "phase", "readings",
        F.when(F.col("total") > 0, round_half_even(busy_share * 100, 1)).alias("cpu_pct"),
        F.coalesce(round_half_even(F.col("rx").cast("double") / 1024, 1), zero).alias("rx_kb"),
        F.coalesce(round_half_even(F.col("tx").cast("double") / 1024, 1), zero).alias("tx_kb"),
    )
