"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from benchlens.plans import campaign, campaign_sql, combining, measurement, workload
from benchlens.plans import combining_sql as csql
from benchlens.plans import measurement_sql as sql
from benchlens.plans import workload_sql as wsql

TABLES = ["prompt_sets", "sweep_specs", "token_stream", "node_readings", "memory_status", "run_listing", "result_files"]

CASES = [
    (measurement.request_metrics, sql.REQUEST_METRICS_SQL, ["request_id"]),
    (measurement.decode_stream_lines, sql.CHUNKS_SQL, ["request_id", "seq"]),
    (measurement.request_latency, sql.REQUEST_LATENCY_SQL, ["request_id"]),
    (measurement.server_metrics, sql.SERVER_METRICS_SQL, ["request_id"]),
    (measurement.malformed_requests, sql.MALFORMED_REQUESTS_SQL, ["request_id"]),
    (measurement.fold_responses, sql.FOLD_RESPONSES_SQL, ["request_id"]),
    (measurement.request_throughput_timeline, sql.REQUEST_THROUGHPUT_TIMELINE_SQL, ["run_name", "minute"]),
    (measurement.decode_node_samples, sql.NODE_SAMPLES_SQL, ["run_name", "node", "ts", "cpu", "rx", "tx"]),
    (measurement.node_usage, sql.NODE_USAGE_SQL, ["request_id", "node"]),
    (measurement.pack_node_usage, sql.PACK_NODE_USAGE_SQL, ["request_id"]),
    (measurement.samples_in_request, sql.SAMPLES_IN_REQUEST_SQL, ["request_id", "node", "ts", "phase", "cpu"]),
    (measurement.decode_memory_samples, sql.MEMORY_SAMPLES_SQL, ["run_name", "timestamp_ms", "vmrss_kb"]),
    (measurement.peak_memory, sql.PEAK_MEMORY_SQL, ["run_name"]),
    (measurement.read_memory_samples, sql.READ_MEMORY_SAMPLES_SQL, ["run_name", "timestamp_ms", "vmrss_kb"]),
    (measurement.measured_rows, sql.MEASURE_RUNS_SQL, ["request_id"]),
    (measurement.tag_measurements, sql.TAG_MEASUREMENTS_SQL, ["request_id"]),
    (measurement.summarize, sql.SUMMARIZE_SQL, ["run_name", "prompt_id", "concurrency"]),
    (measurement.attach_peak_memory, sql.ATTACH_PEAK_MEMORY_SQL, ["request_id"]),
    (workload.sweep_grid, wsql.SWEEP_GRID_SQL, ["sweep_id", "run_name"]),
    (workload.number_prompts, wsql.NUMBER_PROMPTS_SQL, ["catalog", "prompt_length", "prompt_id"]),
    (workload.load_prompts, wsql.LOAD_PROMPTS_SQL, ["catalog", "category", "position"]),
    (workload.missing_requests, wsql.MISSING_REQUESTS_SQL, ["request_id"]),
    (workload.run_completeness, wsql.RUN_COMPLETENESS_SQL, ["run_name"]),
    (workload.warmup_requests, wsql.WARMUP_REQUESTS_SQL, ["run_name"]),
    (combining.discover_runs, csql.DISCOVER_RUNS_SQL, ["run_name"]),
    (combining.parse_run_names, csql.PARSE_RUN_NAMES_SQL, ["allow_suffix", "run_name"]),
    (combining.audit_runs, csql.AUDIT_RUNS_SQL, ["allow_suffix", "run_name"]),
    (campaign.serving_throughput, campaign_sql.SERVING_THROUGHPUT_SQL, ["run_name"]),
    (campaign.inter_token_latency, campaign_sql.INTER_TOKEN_LATENCY_SQL, ["run_name"]),
    (campaign.best_configurations, campaign_sql.BEST_CONFIGURATIONS_SQL, ["model", "prompt_length", "engine", "n", "t", "concurrency"]),
    (campaign.request_memory, campaign_sql.REQUEST_MEMORY_SQL, ["request_id"]),
]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, query, key):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    got = job(spark, sf001).collect()
    cols = list(got[0].asDict().keys())
    expected = con.execute(query).fetchall()
    names = [d[0] for d in con.description]
    exp = [dict(zip(names, r)) for r in expected]

    def norm(row):
        return tuple(row[c].timestamp() if hasattr(row[c], "timestamp") else row[c] for c in cols)

    g = sorted((norm(r.asDict()) for r in got), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    e = sorted((norm(r) for r in exp), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    assert len(g) == len(e)
    bad = [(x, y) for x, y in zip(g, e) if not all(same(a, b) for a, b in zip(x, y))]
    assert not bad, bad[:3]
