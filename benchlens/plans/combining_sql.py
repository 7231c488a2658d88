"""Reference SQL (DuckDB dialect) stating what the run-discovery queries return."""

_NAME = r"^(.+?)__n([0-9]+)__t([0-9]+)__tr([0-9]+)__mt([0-9]+)__tq(TRUE|FALSE)__(short|medium|long)(?:__c([0-9]+))?$"

DISCOVER_RUNS_SQL = r"""
SELECT entry_name AS run_name, has_results FROM run_listing WHERE is_dir
"""

# Both name grammars side by side: run names with and without a concurrency suffix.
_GRAMMARS = "(VALUES (false), (true)) AS s(allow_suffix)"

PARSE_RUN_NAMES_SQL = r"""
WITH r AS (SELECT entry_name AS run_name, regexp_extract(entry_name, '""" + _NAME + r"""', ['m','n','t','tr','mt','tq','len','c']) AS g
           FROM run_listing WHERE is_dir AND regexp_full_match(entry_name, '""" + _NAME + r"""'))
SELECT allow_suffix, run_name, g.m AS model, g.n AS n, g.t AS t, CASE g.tq WHEN 'TRUE' THEN 'turboquant' ELSE 'vanilla' END AS run_group,
  CASE g.len WHEN 'short' THEN '1' WHEN 'medium' THEN '2' ELSE '3' END AS prompt_id,
  CASE WHEN g.c = '' THEN '1' ELSE g.c END AS concurrency
FROM r, """ + _GRAMMARS + r"""
WHERE allow_suffix OR g.c = ''
"""

AUDIT_RUNS_SQL = r"""
WITH r AS (SELECT entry_name AS run_name, has_results, allow_suffix,
             regexp_full_match(entry_name, '""" + _NAME + r"""') AND (allow_suffix OR regexp_extract(entry_name, '__c([0-9]+)$', 1) = '') AS matches
           FROM run_listing, """ + _GRAMMARS + r""" WHERE is_dir)
SELECT allow_suffix, run_name, CASE WHEN NOT matches THEN 'no_match' ELSE 'missing_results' END AS reason
FROM r WHERE NOT matches OR NOT has_results
"""
