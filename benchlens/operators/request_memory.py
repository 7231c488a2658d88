"""The server's memory when each request starts, and its peak while the request runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlens.functions.numeric import floor_div
from benchlens.operators.telemetry import BUCKET_SECONDS, CHAIN_BUCKET_SECONDS, VMRSS_PATTERN


def memory_snapshots(status: DataFrame) -> DataFrame:
    """Distinct ``(run_name, ts, vmrss_kb)`` of the snapshots that show resident memory."""
    kb = F.regexp_extract("status_text", VMRSS_PATTERN, 1).try_cast("bigint")
    return status.select("run_name", "ts", kb.alias("vmrss_kb")).where("vmrss_kb is not null").distinct()


def latest_before(events: DataFrame, log: DataFrame, key: str, value: str) -> DataFrame:
    """``events`` with the latest ``value`` of ``log`` at or before their ``ts``; of several at one time, the largest.

    Both have ``key`` and ``ts``. Events and log entries are sorted together within
    hours, and one row for each hour carries the latest value on, so that
    a key with a long log spreads over many tasks.
    """
    hour = floor_div(F.unix_micros("ts"), CHAIN_BUCKET_SECONDS * 1_000_000)
    both = log.select(key, "ts", value, F.lit(False).alias("_event")).unionByName(events.withColumn("_event", F.lit(True)), allowMissingColumns=True).withColumn("_hour", hour)
    so_far = Window.partitionBy(key, "_hour").orderBy("ts", "_event", value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(~F.col("_event"), F.struct("ts", value)))[value]
    carried = both.groupBy(key, "_hour").agg(last.alias("_last")).select(key, "_hour", F.last("_last", True).over(earlier).alias("_carried"))
    found = both.withColumn(value, F.last(value, True).over(so_far)).where("_event").join(carried, [key, "_hour"])
    return found.withColumn(value, F.coalesce(value, "_carried")).select(*events.columns, value)


def request_memory(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per request: ``start_kb``, ``peak_kb``, ``growth_kb``, and whether its peak is the run's.

    ``requests`` has ``run_name``, ``request_id``, ``start_ts`` and ``end_ts``. The start
    is the latest snapshot at or before it. The peak is the largest of the start and
    the snapshots while the request runs; requests in flight together share these.
    """
    minute = BUCKET_SECONDS * 1_000_000
    starts = latest_before(requests.withColumn("ts", F.col("start_ts")), snapshots, "run_name", "vmrss_kb").select("request_id", F.col("vmrss_kb").alias("start_kb"))
    spans = requests.withColumn("minute", F.explode(F.sequence(floor_div(F.unix_micros("start_ts"), minute), floor_div(F.unix_micros("end_ts"), minute))))
    inside = spans.join(snapshots.withColumn("minute", floor_div(F.unix_micros("ts"), minute)), ["run_name", "minute"]).where(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
    peaks = inside.groupBy("request_id").agg(F.max("vmrss_kb").alias("inside_kb"))
    runs = snapshots.groupBy("run_name").agg(F.max("vmrss_kb").alias("run_kb"))
    peak = F.greatest("start_kb", "inside_kb")
    return requests.join(starts, "request_id").join(peaks, "request_id", "left").join(runs, "run_name", "left").select(
        "run_name", "request_id", "start_kb", peak.alias("peak_kb"), (peak - F.col("start_kb")).alias("growth_kb"), (peak == F.col("run_kb")).alias("at_run_peak")
    )
