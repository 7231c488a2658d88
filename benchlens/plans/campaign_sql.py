"""Reference SQL (DuckDB dialect) stating what the serving and configuration queries return."""

from benchlens.plans.measurement_sql import CHUNKS_SQL, MEASURE_RUNS_SQL, REQUEST_METRICS_SQL

# Metrics of every request with the times of its markers.
_TIMED_SQL = REQUEST_METRICS_SQL.replace("SELECT run_name, request_id, text,", "SELECT run_name, request_id, start_ts, end_ts, text,", 1)
_NO_WARMUP = "NOT starts_with(split_part(request_id, '/', 2), 'warmup-')"

SERVING_THROUGHPUT_SQL = r"""
WITH r AS (SELECT * FROM (""" + _TIMED_SQL + r""") WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND """ + _NO_WARMUP + r"""),
e AS (SELECT run_name, epoch_us(start_ts) AS t_us, 1 AS d FROM r WHERE end_ts > start_ts
      UNION ALL SELECT run_name, epoch_us(end_ts), -1 FROM r WHERE end_ts > start_ts),
s AS (SELECT run_name, t_us, sum(d) AS d FROM e GROUP BY run_name, t_us),
f AS (SELECT run_name, sum(d) OVER w AS flying, lead(t_us) OVER w - t_us AS us FROM s WINDOW w AS (PARTITION BY run_name ORDER BY t_us)),
b AS (SELECT run_name, coalesce(sum(us) FILTER (WHERE flying > 0), 0) / 1000.0 AS busy_ms, max(flying) AS most FROM f GROUP BY run_name),
t AS (SELECT run_name, count(*) AS requests, sum(tokens_predicted) AS tokens FROM r GROUP BY run_name)
SELECT run_name, requests, tokens, CAST(coalesce(busy_ms, 0) AS DOUBLE) AS busy_ms, coalesce(most, 0) AS max_in_flight,
  CASE WHEN busy_ms > 0 THEN CAST(tokens AS DOUBLE) / busy_ms * 1000 END AS tokens_per_second
FROM t LEFT JOIN b USING (run_name)
"""

INTER_TOKEN_LATENCY_SQL = r"""
WITH c AS (SELECT * FROM (""" + CHUNKS_SQL + r""") WHERE (reasoning <> '' OR content <> '') AND """ + _NO_WARMUP + r"""),
g AS (SELECT run_name, request_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY request_id ORDER BY seq))) / 1000.0 AS ms FROM c)
SELECT run_name, count(DISTINCT request_id) AS requests, count(*) AS gaps, avg(CAST(ms AS DOUBLE)) AS mean_ms,
  quantile_cont(CAST(ms AS DOUBLE), 0.5) AS p50_ms, quantile_cont(CAST(ms AS DOUBLE), 0.95) AS p95_ms,
  quantile_cont(CAST(ms AS DOUBLE), 0.99) AS p99_ms, CAST(max(ms) AS DOUBLE) AS max_ms
FROM g WHERE ms IS NOT NULL GROUP BY run_name
"""

BEST_CONFIGURATIONS_SQL = r"""
WITH m AS (SELECT *, CAST(regexp_extract(run_name, '__t([0-9]+)__tr', 1) AS INT) AS t FROM (""" + MEASURE_RUNS_SQL + r""")
           WHERE ttft_ms <> 0 AND tokens_predicted <> 0 AND predicted_per_token_ms <> 0),
c AS (SELECT model, prompt_length, engine, n, t, concurrency, CAST(n * t AS BIGINT) AS cores, count(*) AS requests,
        avg(ttft_ms) AS ttft_ms, avg(predicted_per_token_ms) AS tpot_ms
      FROM m GROUP BY ALL)
SELECT * FROM c AS a WHERE NOT EXISTS (
  SELECT 1 FROM c AS b WHERE b.model = a.model AND b.prompt_length = a.prompt_length
    AND b.cores <= a.cores AND b.concurrency >= a.concurrency AND b.ttft_ms <= a.ttft_ms * (1 + 1e-9) AND b.tpot_ms <= a.tpot_ms * (1 + 1e-9)
    AND (b.cores < a.cores OR b.concurrency > a.concurrency OR b.ttft_ms * (1 + 1e-9) < a.ttft_ms OR b.tpot_ms * (1 + 1e-9) < a.tpot_ms))
"""

REQUEST_MEMORY_SQL = r"""
WITH k AS (SELECT run_name, ts, CAST(regexp_extract(status_text, '(?m)^VmRSS\S*[ \t]+([0-9]+)(?:[ \t]|$)', 1) AS BIGINT) AS kb
           FROM memory_status WHERE regexp_extract(status_text, '(?m)^VmRSS\S*[ \t]+([0-9]+)(?:[ \t]|$)', 1) <> ''),
r AS (SELECT m.run_name, m.request_id, t.start_ts, t.end_ts FROM (""" + MEASURE_RUNS_SQL + r""") AS m JOIN (""" + _TIMED_SQL + r""") AS t USING (request_id)
      WHERE m.n = 1 AND t.start_ts IS NOT NULL AND t.end_ts IS NOT NULL),
s AS (SELECT r.run_name, r.request_id, max({'ts': k.ts, 'kb': k.kb}) FILTER (WHERE k.ts <= r.start_ts) AS first,
        max(k.kb) FILTER (WHERE k.ts BETWEEN r.start_ts AND r.end_ts) AS inside, max(k.kb) AS most
      FROM r LEFT JOIN k ON k.run_name = r.run_name GROUP BY r.run_name, r.request_id)
SELECT run_name, request_id, first.kb AS start_kb, greatest(first.kb, inside) AS peak_kb, greatest(first.kb, inside) - first.kb AS growth_kb,
  greatest(first.kb, inside) = most AS at_run_peak
FROM s
"""
