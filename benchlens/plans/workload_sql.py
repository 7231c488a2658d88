"""Reference SQL (DuckDB dialect) stating what the planning and completeness queries return."""

# Runs of every sweep: the cross product of its lists.
SWEEP_GRID_SQL = r"""
WITH m AS (SELECT *, unnest(models) AS model_file FROM sweep_specs),
n AS (SELECT *, unnest(nodes) AS n_ FROM m),
t AS (SELECT *, unnest(threads) AS t_ FROM n),
tr AS (SELECT *, unnest(trials) AS tr_ FROM t),
mt AS (SELECT *, unnest(max_tokens) AS mt_ FROM tr),
l AS (SELECT *, unnest(lengths) AS len_ FROM mt),
c AS (SELECT *, unnest(coalesce(concurrency, [NULL::INT])) AS c_ FROM l),
g AS (
  SELECT sweep_id, CASE WHEN ends_with(model_file, '.gguf') THEN model_file[1:length(model_file) - 5] ELSE model_file END AS model,
    CAST(n_ AS INT) AS n, CAST(t_ AS INT) AS t, CAST(tr_ AS INT) AS trials, CAST(mt_ AS INT) AS max_tokens,
    CASE WHEN turbo THEN 'TRUE' ELSE 'FALSE' END AS turbo, len_ AS prompt_length,
    CAST(coalesce(c_, 1) AS INT) AS concurrency, catalog, concurrency IS NOT NULL AS has_levels
  FROM c
)
SELECT sweep_id, model || '__n' || n || '__t' || t || '__tr' || trials || '__mt' || max_tokens || '__tq' || turbo || '__' || prompt_length
    || CASE WHEN has_levels THEN '__c' || concurrency ELSE '' END AS run_name,
  model, n, t, trials, max_tokens, turbo, prompt_length, concurrency, catalog
FROM g
"""

# Prompts of every (catalogue, category) pair numbered from 1 by position.
NUMBER_PROMPTS_SQL = r"""
SELECT catalog, category AS prompt_length,
  CAST(row_number() OVER (PARTITION BY catalog, category ORDER BY position) AS INT) AS prompt_id,
  CAST(position AS INT) AS position, prompt
FROM prompt_sets
"""

# Every prompt with the rank of its category in its catalogue.
LOAD_PROMPTS_SQL = r"""
WITH c AS (
  SELECT catalog, category,
    CAST(row_number() OVER (PARTITION BY catalog ORDER BY
      CASE category WHEN 'short' THEN 1 WHEN 'medium' THEN 2 WHEN 'long' THEN 3 ELSE 4 END, category) - 1 AS INT) AS category_idx
  FROM (SELECT DISTINCT catalog, category FROM prompt_sets)
)
SELECT p.catalog, p.category, c.category_idx, CAST(p.position AS INT) AS position, p.prompt
FROM prompt_sets p JOIN c USING (catalog, category)
"""

# Planned request ids of every run (no prompt text or body).
_PLANNED_IDS = r"""
WITH runs AS (""" + SWEEP_GRID_SQL + r"""),
np AS (""" + NUMBER_PROMPTS_SQL + r"""),
rp AS (SELECT r.run_name, r.trials, r.concurrency, np.prompt_id FROM runs r JOIN np ON np.catalog = r.catalog AND np.prompt_length = r.prompt_length),
tr AS (SELECT *, unnest(range(1, trials + 1)) AS trial FROM rp),
planned AS (SELECT DISTINCT run_name, CAST(trial AS INT) AS trial, prompt_id, CAST(replica AS INT) AS replica,
    run_name || '/' || trial || '/' || prompt_id || '/' || replica AS request_id
  FROM (SELECT *, unnest(range(1, concurrency + 1)) AS replica FROM tr))
"""

MISSING_REQUESTS_SQL = _PLANNED_IDS + r"""
SELECT run_name, request_id, trial, prompt_id, replica FROM planned
WHERE request_id NOT IN (SELECT request_id FROM token_stream)
"""

RUN_COMPLETENESS_SQL = _PLANNED_IDS + r""",
rec AS (SELECT request_id, bool_or(kind = 'end') AS has_end FROM token_stream GROUP BY request_id),
per_run AS (
  SELECT p.run_name, count(*) AS planned, count(rec.request_id) AS recorded, count(*) FILTER (WHERE rec.has_end) AS finished
  FROM planned p LEFT JOIN rec USING (request_id) GROUP BY p.run_name
),
warm AS (
  SELECT split_part(request_id, '/', 1) AS run_name, count(*) AS warmups FROM rec
  WHERE starts_with(split_part(request_id, '/', 2), 'warmup-') GROUP BY 1
)
SELECT run_name, planned, recorded, finished, coalesce(warmups, 0) AS warmups, finished = planned AS complete
FROM per_run LEFT JOIN warm USING (run_name)
"""

WARMUP_REQUESTS_SQL = r"""
WITH runs AS (""" + SWEEP_GRID_SQL + r"""),
lv AS (SELECT run_name, min(concurrency) AS concurrency FROM runs GROUP BY run_name),
rec AS (SELECT request_id, min(run_name) AS run_name, bool_or(kind = 'end') AS has_end FROM token_stream GROUP BY request_id),
act AS (SELECT DISTINCT run_name FROM rec),
w AS (SELECT run_name, count(*) AS found, count(*) FILTER (WHERE has_end) AS finished FROM rec
      WHERE starts_with(split_part(request_id, '/', 2), 'warmup-') GROUP BY run_name)
SELECT lv.run_name, CAST(lv.concurrency AS INT) AS concurrency, CAST(1 + least(lv.concurrency, 4) AS INT) AS expected,
  coalesce(w.found, 0) AS found, coalesce(w.finished, 0) AS finished, coalesce(w.found, 0) >= 1 + least(lv.concurrency, 4) AS ok
FROM lv JOIN act USING (run_name) LEFT JOIN w USING (run_name)
"""
