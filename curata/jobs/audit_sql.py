"""Reference SQL (DuckDB dialect) for the audit-log jobs, stated with plain
per-file windows over the raw lines."""

from __future__ import annotations

_EVENTS = r"""
WITH p AS (
  SELECT line_no, log_file, string_split(line, ' | ') AS parts FROM audit_lines),
e AS (
  SELECT line_no, log_file, parts,
         CASE WHEN len(parts) >= 5
               AND regexp_full_match(parts[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN TRY_CAST(parts[1] AS TIMESTAMP) END AS ts
  FROM p),
events AS (
  SELECT line_no, log_file,
         ts AS event_time,
         CASE WHEN ts IS NOT NULL THEN parts[2] END AS user_name,
         CASE WHEN ts IS NOT NULL THEN parts[3] END AS action,
         CASE WHEN ts IS NOT NULL THEN parts[4] END AS entity,
         CASE WHEN ts IS NOT NULL THEN array_to_string(parts[5:], ' | ') END AS details,
         ts IS NOT NULL AS well_formed
  FROM e)"""

_RUNS = _EVENTS + """,
l AS (
  SELECT *, lag(user_name) OVER w AS prev_user, lag(event_time) OVER w AS prev_time
  FROM events WHERE well_formed WINDOW w AS (PARTITION BY log_file ORDER BY line_no)),
s AS (
  SELECT *, CASE WHEN prev_user IS NULL OR prev_user <> user_name OR event_time < prev_time
                      OR event_time - prev_time > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
  FROM l),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY log_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run_no FROM s)"""

AUDIT_LOG_PARSE_SQL = _EVENTS + """
SELECT line_no, log_file, event_time, user_name, action, entity, details, well_formed FROM events"""

AUDIT_RUN_DURATIONS_SQL = _RUNS + """
SELECT log_file, min(event_time) AS run_start, max(event_time) AS run_end, any_value(user_name) AS user_name,
       count(*) AS events, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000.0 AS duration_ms,
       bool_or(action = 'EXPORT' AND entity = 'QUARANTINE_OUTPUT') AS completed
FROM runs GROUP BY log_file, run_no"""

AUDIT_VALIDATION_HISTORY_SQL = _RUNS + r""",
starts AS (SELECT log_file, run_no, min(event_time) AS run_start FROM runs GROUP BY 1, 2),
v AS (SELECT *, string_split(details, ' | ') AS d FROM runs WHERE action = 'VALIDATION')
SELECT v.line_no, v.log_file, s.run_start, v.entity, d[1] AS rule, d[3] AS severity, CAST(d[2] AS BIGINT) AS failed_rows
FROM v JOIN starts s USING (log_file, run_no)
WHERE len(d) = 3 AND regexp_full_match(d[2], '[0-9]+')"""
