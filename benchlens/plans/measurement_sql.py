"""Reference SQL (DuckDB dialect) stating what the measurement queries return.

Each constant reads the project tables as views named after them and is used
to test the Spark jobs of :mod:`benchlens.plans.measurement`.
"""

# Chunk table: the decoded fields of each distinct stream row.
CHUNKS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM token_stream),
p AS (
  SELECT *, kind = 'line' AS is_line,
    coalesce(starts_with(line, 'data:'), false) AS is_data_raw,
    regexp_replace(substr(line, 6), '^\s+|\s+$', '', 'g') AS payload
  FROM d
),
q AS (
  SELECT *, is_data_raw AND payload = '[DONE]' AS is_done_raw,
    is_data_raw AND payload <> '[DONE]' AS json_chunk,
    is_data_raw AND payload <> '[DONE]'
      AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS valid
  FROM p
)
SELECT run_name, request_id, seq, ts, kind,
  CASE WHEN is_line THEN is_data_raw END AS is_data,
  CASE WHEN is_line THEN is_done_raw END AS is_done,
  CASE WHEN is_line THEN json_chunk AND NOT valid END AS malformed,
  CASE WHEN is_line AND valid THEN json_extract_string(payload, '$.choices[0].delta.reasoning_content') END AS reasoning,
  CASE WHEN is_line AND valid THEN json_extract_string(payload, '$.choices[0].delta.content') END AS content,
  CASE WHEN is_line AND valid THEN json_extract_string(payload, '$.choices[0].finish_reason') END AS finish_reason,
  CASE WHEN is_line THEN coalesce(CASE WHEN valid THEN json_type(payload, '$.timings') END = 'OBJECT', false) END AS has_timings,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.predicted_n') AS BIGINT) END AS predicted_n,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.prompt_n') AS BIGINT) END AS prompt_n,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.cache_n') AS BIGINT) END AS cache_n,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.prompt_ms') AS DOUBLE) END AS prompt_ms,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.prompt_per_token_ms') AS DOUBLE) END AS prompt_per_token_ms,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.prompt_per_second') AS DOUBLE) END AS prompt_per_second,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.predicted_ms') AS DOUBLE) END AS predicted_ms,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.predicted_per_token_ms') AS DOUBLE) END AS predicted_per_token_ms,
  CASE WHEN is_line AND valid THEN CAST(json_extract(payload, '$.timings.predicted_per_second') AS DOUBLE) END AS predicted_per_second
FROM q
"""

# Per-request fold of the chunk table, then latencies and server metrics.
REQUEST_METRICS_SQL = r"""
WITH c AS (""" + CHUNKS_SQL + r"""),
f AS (
  SELECT request_id, min(run_name) AS run_name,
    min(ts) FILTER (WHERE kind = 'start') AS start_ts,
    max(ts) FILTER (WHERE kind = 'end') AS end_ts,
    arg_min(ts, seq) FILTER (WHERE coalesce(reasoning <> '', false) OR coalesce(content <> '', false)) AS first_token_ts,
    coalesce(string_agg(coalesce(CASE WHEN reasoning <> '' THEN reasoning END, '') || coalesce(CASE WHEN content <> '' THEN content END, ''), '' ORDER BY seq)
      FILTER (WHERE coalesce(reasoning <> '', false) OR coalesce(content <> '', false)), '') AS text,
    coalesce(arg_max(finish_reason, seq) FILTER (WHERE finish_reason <> ''), 'unknown') AS stop_type,
    count(*) FILTER (WHERE malformed) AS malformed_chunks,
    arg_max({'predicted_n': predicted_n, 'prompt_n': prompt_n, 'cache_n': cache_n, 'prompt_ms': prompt_ms,
      'prompt_per_token_ms': prompt_per_token_ms, 'prompt_per_second': prompt_per_second, 'predicted_ms': predicted_ms,
      'predicted_per_token_ms': predicted_per_token_ms, 'predicted_per_second': predicted_per_second}, seq)
      FILTER (WHERE has_timings) AS tm
  FROM c GROUP BY request_id
)
SELECT run_name, request_id, text,
  CASE WHEN first_token_ts IS NULL THEN 0 ELSE CAST(floor((epoch_us(first_token_ts) - epoch_us(start_ts)) / 1000) AS BIGINT) END AS ttft_ms,
  CASE WHEN first_token_ts IS NULL THEN 0 ELSE CAST(floor((epoch_us(end_ts) - epoch_us(first_token_ts)) / 1000) AS BIGINT) END AS client_decode_ms,
  CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000) AS BIGINT) AS wall_ms,
  coalesce(tm.predicted_n, 0) AS tokens_predicted, coalesce(tm.prompt_n, 0) AS tokens_evaluated,
  coalesce(tm.cache_n, 0) AS tokens_cached, stop_type, stop_type = 'length' AS truncated,
  coalesce(tm.prompt_ms, 0) AS prompt_ms, coalesce(tm.prompt_per_token_ms, 0) AS prompt_per_token_ms,
  coalesce(tm.prompt_per_second, 0) AS prompt_per_second, coalesce(tm.predicted_ms, 0) AS predicted_ms,
  coalesce(tm.predicted_per_token_ms, 0) AS predicted_per_token_ms,
  coalesce(tm.predicted_per_second, 0) AS predicted_per_second, malformed_chunks
FROM f
"""

# Decoded node readings.
NODE_SAMPLES_SQL = r"""
WITH t AS (
  SELECT *, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok,
    regexp_replace(rx, '^\s+|\s+$', '', 'g') AS rxs, regexp_replace(tx, '^\s+|\s+$', '', 'g') AS txs
  FROM node_readings
),
l AS (
  SELECT *, list_transform(tok[2:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN CAST(x AS BIGINT) END) AS ints FROM t
),
m AS (
  SELECT *, list_sum(ints) AS total,
    tok[1] = 'cpu' AND len(ints) >= 4 AND list_count(ints) = len(ints) AS shape_ok FROM l
)
SELECT run_name, node, node_idx, ts,
  CASE WHEN source = 'remote' THEN
    CASE WHEN len(tok) = 3 AND regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND regexp_full_match(tok[3], '[+-]?[0-9]+') THEN CAST(tok[1] AS DOUBLE) ELSE 0.0 END
  ELSE CASE WHEN coalesce(shape_ok AND total <> 0, false) THEN round_even((1 - ints[4] / total) * 100, 1) + 0.0 ELSE 0.0 END END AS cpu,
  CASE WHEN source = 'remote' THEN
    CASE WHEN len(tok) = 3 AND regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND regexp_full_match(tok[3], '[+-]?[0-9]+') THEN CAST(tok[2] AS BIGINT) ELSE 0 END
  ELSE CASE WHEN coalesce(regexp_full_match(rxs, '[+-]?[0-9]+') AND regexp_full_match(txs, '[+-]?[0-9]+'), false) THEN CAST(rxs AS BIGINT) ELSE 0 END END AS rx,
  CASE WHEN source = 'remote' THEN
    CASE WHEN len(tok) = 3 AND regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND regexp_full_match(tok[3], '[+-]?[0-9]+') THEN CAST(tok[3] AS BIGINT) ELSE 0 END
  ELSE CASE WHEN coalesce(regexp_full_match(rxs, '[+-]?[0-9]+') AND regexp_full_match(txs, '[+-]?[0-9]+'), false) THEN CAST(txs AS BIGINT) ELSE 0 END END AS tx
FROM m
"""

# Node usage per request and node over the readings inside each request span.
NODE_USAGE_SQL = r"""
WITH s AS (""" + NODE_SAMPLES_SQL + r"""),
r AS (""" + REQUEST_METRICS_SQL.replace("SELECT run_name, request_id, text,", "SELECT run_name, request_id, start_ts, end_ts, text,", 1) + r"""),
j AS (
  SELECT r.request_id, s.node, s.node_idx, s.ts, s.cpu, s.rx, s.tx,
    row_number() OVER (PARTITION BY r.request_id, s.node ORDER BY s.ts) AS i,
    count(*) OVER (PARTITION BY r.request_id, s.node) AS n
  FROM r JOIN s ON s.run_name = r.run_name AND s.ts BETWEEN r.start_ts AND r.end_ts
)
SELECT request_id, node, min(node_idx) AS node_idx,
  CASE WHEN max(n) > 2 THEN round_even(avg(cpu) FILTER (WHERE i > 1 AND i < n), 1) + 0.0 ELSE 0.0 END AS cpu_pct,
  CASE WHEN max(n) >= 2 THEN round_even((max(rx) FILTER (WHERE i = n) - max(rx) FILTER (WHERE i = 1)) / 1024, 1) + 0.0 ELSE 0.0 END AS rx_kb,
  CASE WHEN max(n) >= 2 THEN round_even((max(tx) FILTER (WHERE i = n) - max(tx) FILTER (WHERE i = 1)) / 1024, 1) + 0.0 ELSE 0.0 END AS tx_kb
FROM j GROUP BY request_id, node
"""

# Resident memory series and the per-run peak.
MEMORY_SAMPLES_SQL = r"""
SELECT run_name, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS timestamp_ms,
  CAST(regexp_extract(status_text, '(?m)^VmRSS\S*[ \t]+([0-9]+)(?:[ \t]|$)', 1) AS BIGINT) AS vmrss_kb
FROM memory_status
WHERE regexp_extract(status_text, '(?m)^VmRSS\S*[ \t]+([0-9]+)(?:[ \t]|$)', 1) <> ''
"""

PEAK_MEMORY_SQL = r"""
SELECT run_name, round_even(greatest(max(vmrss_kb), 0) / 1024, 1) AS peak_memory_mb
FROM (""" + MEMORY_SAMPLES_SQL + r""") GROUP BY run_name
"""

# Measured result rows: planned, well-formed requests with latencies, server
# metrics, node lists over every node of the run, and the run's peak memory.
MEASURE_RUNS_SQL = r"""
WITH m AS (""" + REQUEST_METRICS_SQL.replace("SELECT run_name, request_id, text,", "SELECT run_name, request_id, start_ts, end_ts, text,", 1) + r"""),
u AS (""" + NODE_USAGE_SQL + r"""),
runs AS (SELECT sweep_id, catalog, turbo, unnest(models) AS mf, nodes, threads, trials, max_tokens, lengths, concurrency FROM sweep_specs),
g1 AS (SELECT *, unnest(nodes) AS n_ FROM runs), g2 AS (SELECT *, unnest(threads) AS t_ FROM g1),
g3 AS (SELECT *, unnest(trials) AS tr_ FROM g2), g4 AS (SELECT *, unnest(max_tokens) AS mt_ FROM g3),
g5 AS (SELECT *, unnest(lengths) AS len_ FROM g4), g6 AS (SELECT *, unnest(coalesce(concurrency, [NULL::INT])) AS c_ FROM g5),
g AS (SELECT CASE WHEN ends_with(mf, '.gguf') THEN mf[1:length(mf) - 5] ELSE mf END AS model, n_ AS n, t_, tr_, mt_,
        CASE WHEN turbo THEN 'TRUE' ELSE 'FALSE' END AS tq, len_ AS prompt_length, coalesce(c_, 1) AS c, catalog, concurrency IS NOT NULL AS lv FROM g6),
rn AS (SELECT *, model || '__n' || n || '__t' || t_ || '__tr' || tr_ || '__mt' || mt_ || '__tq' || tq || '__' || prompt_length
        || CASE WHEN lv THEN '__c' || c ELSE '' END AS run_name FROM g),
np AS (SELECT catalog, category, row_number() OVER (PARTITION BY catalog, category ORDER BY position) AS prompt_id FROM prompt_sets),
w AS (SELECT DISTINCT rn.run_name, CAST(trial AS INT) AS trial, CAST(np.prompt_id AS INT) AS prompt_id, CAST(rn.c AS INT) AS concurrency,
        CAST(rn.n AS INT) AS n, rn.model, CASE WHEN rn.tq = 'TRUE' THEN 'turboquant' ELSE 'vanilla' END AS engine, rn.prompt_length,
        rn.run_name || '/' || trial || '/' || np.prompt_id || '/' || replica AS request_id
      FROM rn JOIN np ON np.catalog = rn.catalog AND np.category = rn.prompt_length,
        unnest(range(1, rn.tr_ + 1)) AS t1(trial), unnest(range(1, rn.c + 1)) AS t2(replica)),
nodes AS (SELECT DISTINCT run_name, node, node_idx FROM node_readings),
pk AS (
  SELECT m.request_id,
    coalesce(string_agg(printf('%.1f', coalesce(u.cpu_pct, 0.0) + 0.0), ',' ORDER BY nodes.node_idx) FILTER (WHERE nodes.node IS NOT NULL), '') AS nodes_cpu_pct,
    coalesce(string_agg(printf('%.1f', coalesce(u.rx_kb, 0.0) + 0.0), ',' ORDER BY nodes.node_idx) FILTER (WHERE nodes.node IS NOT NULL), '') AS nodes_net_rx_kb,
    coalesce(string_agg(printf('%.1f', coalesce(u.tx_kb, 0.0) + 0.0), ',' ORDER BY nodes.node_idx) FILTER (WHERE nodes.node IS NOT NULL), '') AS nodes_net_tx_kb
  FROM m LEFT JOIN nodes ON nodes.run_name = m.run_name LEFT JOIN u ON u.request_id = m.request_id AND u.node = nodes.node
  GROUP BY m.request_id
),
peak AS (""" + PEAK_MEMORY_SQL + r""")
SELECT w.run_name, w.request_id, w.trial, w.prompt_id, w.concurrency, w.n, w.model, w.engine, w.prompt_length,
  m.ttft_ms, m.client_decode_ms, m.tokens_predicted, m.tokens_evaluated, m.tokens_cached, m.stop_type, m.truncated,
  m.prompt_ms, m.prompt_per_token_ms, m.prompt_per_second, m.predicted_ms, m.predicted_per_token_ms, m.predicted_per_second,
  m.wall_ms, pk.nodes_cpu_pct, pk.nodes_net_rx_kb, pk.nodes_net_tx_kb,
  CASE WHEN w.n > 1 THEN NULL ELSE coalesce(peak.peak_memory_mb, 0.0) END AS peak_memory_mb
FROM m JOIN w USING (request_id) JOIN pk USING (request_id) LEFT JOIN peak ON peak.run_name = w.run_name
WHERE m.malformed_chunks = 0
"""

# Workload tags of measured requests: the tag columns of the measured rows.
TAG_MEASUREMENTS_SQL = r"""
SELECT request_id, run_name, trial, prompt_id, concurrency, n, model, engine, prompt_length
FROM (""" + MEASURE_RUNS_SQL + r""")
"""

# Run peak memory on each measured request row.
ATTACH_PEAK_MEMORY_SQL = r"""
SELECT request_id, run_name, n, peak_memory_mb FROM (""" + MEASURE_RUNS_SQL + r""")
"""

# Per-run results files read back: the measured rows without the request id.
WRITE_RESULTS_SQL = r"""
SELECT run_name, trial, prompt_id, concurrency, n, model, engine, prompt_length, ttft_ms, client_decode_ms,
  tokens_predicted, tokens_evaluated, tokens_cached, stop_type, truncated, prompt_ms, prompt_per_token_ms,
  prompt_per_second, predicted_ms, predicted_per_token_ms, predicted_per_second, wall_ms, nodes_cpu_pct,
  nodes_net_rx_kb, nodes_net_tx_kb, peak_memory_mb
FROM (""" + MEASURE_RUNS_SQL + r""")
"""

# Client-side latencies of every recorded request.
REQUEST_LATENCY_SQL = r"""
SELECT request_id, ttft_ms, client_decode_ms, wall_ms FROM (""" + REQUEST_METRICS_SQL + r""")
"""

# Server token counts and timings of every recorded request.
SERVER_METRICS_SQL = r"""
SELECT request_id, tokens_predicted, tokens_evaluated, tokens_cached, stop_type, truncated, prompt_ms,
  prompt_per_token_ms, prompt_per_second, predicted_ms, predicted_per_token_ms, predicted_per_second
FROM (""" + REQUEST_METRICS_SQL + r""")
"""

# Requests with unparsable data lines, foreign lines or no end marker, with
# counts per kind of fault; comment and empty lines are not faults.
MALFORMED_REQUESTS_SQL = r"""
WITH c AS (""" + CHUNKS_SQL + r"""),
l AS (SELECT DISTINCT request_id, seq, kind, line FROM token_stream),
fl AS (
  SELECT request_id,
    count(*) FILTER (WHERE kind = 'line' AND NOT coalesce(starts_with(line, 'data:'), false)
      AND coalesce(NOT starts_with(line, ':') AND line <> '', false)) AS foreign_lines
  FROM l GROUP BY request_id
),
f AS (
  SELECT request_id, min(run_name) AS run_name, count(*) FILTER (WHERE malformed) AS malformed_chunks,
    count(*) FILTER (WHERE kind = 'end') = 0 AS no_end, count(*) FILTER (WHERE has_timings) = 0 AS no_timings
  FROM c GROUP BY request_id
)
SELECT f.run_name, f.request_id, f.malformed_chunks, fl.foreign_lines, f.no_end, f.no_timings
FROM f JOIN fl USING (request_id)
WHERE f.malformed_chunks > 0 OR fl.foreign_lines > 0 OR f.no_end
"""

# Per-request fold: marker and first-token times, ordered text, stop reason,
# malformed count and the last chunk timings (NULL when no chunk has them).
FOLD_RESPONSES_SQL = REQUEST_METRICS_SQL.split("\nSELECT run_name, request_id, text,", 1)[0] + r"""
SELECT run_name, request_id, start_ts, first_token_ts, end_ts, text, stop_type, malformed_chunks,
  tm.predicted_n AS predicted_n, tm.prompt_n AS prompt_n, tm.cache_n AS cache_n, tm.prompt_ms AS prompt_ms,
  tm.prompt_per_token_ms AS prompt_per_token_ms, tm.prompt_per_second AS prompt_per_second,
  tm.predicted_ms AS predicted_ms, tm.predicted_per_token_ms AS predicted_per_token_ms,
  tm.predicted_per_second AS predicted_per_second
FROM f
"""

# Per request with node usage: comma-joined figures in node order, one decimal each.
PACK_NODE_USAGE_SQL = r"""
SELECT request_id,
  string_agg(printf('%.1f', cpu_pct + 0.0), ',' ORDER BY node_idx, node) AS nodes_cpu_pct,
  string_agg(printf('%.1f', rx_kb + 0.0), ',' ORDER BY node_idx, node) AS nodes_net_rx_kb,
  string_agg(printf('%.1f', tx_kb + 0.0), ',' ORDER BY node_idx, node) AS nodes_net_tx_kb
FROM (""" + NODE_USAGE_SQL + r""") GROUP BY request_id
"""

# Each node reading inside a request's span, marked start, loop or end per node.
SAMPLES_IN_REQUEST_SQL = r"""
WITH s AS (""" + NODE_SAMPLES_SQL + r"""),
r AS (""" + REQUEST_METRICS_SQL.replace("SELECT run_name, request_id, text,", "SELECT run_name, request_id, start_ts, end_ts, text,", 1) + r"""),
j AS (
  SELECT r.request_id, s.node, s.node_idx, s.ts, s.cpu, s.rx, s.tx,
    row_number() OVER (PARTITION BY r.request_id, s.node ORDER BY s.ts, s.cpu, s.rx, s.tx) AS i,
    count(*) OVER (PARTITION BY r.request_id, s.node) AS n
  FROM r JOIN s ON s.run_name = r.run_name AND s.ts BETWEEN r.start_ts AND r.end_ts
)
SELECT request_id, node, node_idx, ts, CASE WHEN i = 1 THEN 'start' WHEN i = n THEN 'end' ELSE 'loop' END AS phase,
  cpu, rx, tx
FROM j
"""

# Memory series kept when both figures are finite numbers, resident memory as double.
READ_MEMORY_SAMPLES_SQL = r"""
SELECT run_name, timestamp_ms, CAST(vmrss_kb AS DOUBLE) AS vmrss_kb FROM (""" + MEMORY_SAMPLES_SQL + r""")
"""

# The twelve summarised request metrics, in output order.
_SUMMARY_METRICS = (
    "ttft_ms", "client_decode_ms", "tokens_predicted", "tokens_evaluated", "tokens_cached", "prompt_ms",
    "prompt_per_token_ms", "prompt_per_second", "predicted_ms", "predicted_per_token_ms", "predicted_per_second",
    "wall_ms",
)

# Per run, prompt and concurrency: half-even 2-decimal mean and sample deviation
# (0.0 for one value) of each metric, with the run's metadata.
SUMMARIZE_SQL = (
    "SELECT run_name, min(model) AS model, min(engine) AS engine, min(prompt_length) AS prompt_length, concurrency,\n"
    "  min(peak_memory_mb) AS peak_memory_mb, prompt_id,\n  "
    + ",\n  ".join(f"round_even(avg({m}), 2) AS {m}_mean" for m in _SUMMARY_METRICS)
    + ",\n  "
    + ",\n  ".join(
        f"round_even(CASE WHEN count({m}) = 1 THEN 0.0 ELSE stddev_samp({m}) END, 2) AS {m}_std" for m in _SUMMARY_METRICS
    )
    + "\nFROM (" + MEASURE_RUNS_SQL + ")\nGROUP BY run_name, prompt_id, concurrency\n"
)

# Requests closed by completeness (every seq from 0 to the end marker's seq,
# nothing beyond it) with their metrics and whether both markers arrived.
STREAM_REQUEST_METRICS_SQL = r"""
WITH m AS (""" + REQUEST_METRICS_SQL.replace("SELECT run_name, request_id, text,", "SELECT run_name, request_id, start_ts, end_ts, text,", 1) + r"""),
d AS (SELECT DISTINCT request_id, seq, kind FROM token_stream),
closed AS (
  SELECT request_id FROM d GROUP BY request_id
  HAVING min(seq) = 0 AND count(*) = max(seq) + 1 AND max(seq) FILTER (WHERE kind = 'end') = max(seq)
)
SELECT run_name, request_id, text, ttft_ms, client_decode_ms, wall_ms, tokens_predicted, tokens_evaluated, tokens_cached,
  stop_type, truncated, prompt_ms, prompt_per_token_ms, prompt_per_second, predicted_ms, predicted_per_token_ms,
  predicted_per_second, malformed_chunks, start_ts IS NOT NULL AND end_ts IS NOT NULL AS complete
FROM m JOIN closed USING (request_id)
"""

# Finished, non-warm-up requests and their generated tokens per run and minute of completion.
REQUEST_THROUGHPUT_TIMELINE_SQL = r"""
SELECT run_name, date_trunc('minute', end_ts) AS minute, count(*) AS requests,
  sum(coalesce(predicted_n, 0)) AS tokens, sum(coalesce(predicted_n, 0)) / 60.0 AS tokens_per_second
FROM (""" + FOLD_RESPONSES_SQL + r""")
WHERE end_ts IS NOT NULL AND NOT coalesce(starts_with(split_part(request_id, '/', 2), 'warmup-'), false)
GROUP BY run_name, date_trunc('minute', end_ts)
"""
