"""DuckDB queries that compute the expected results of the exact (non-approximate) audit reports."""

from keepstep.jobs.audit_loads_sql import SOURCE_IN_TARGET_SCHEMA, NORMALIZED_TARGET

FIRST_PENDING_ENTRIES = f"""
{SOURCE_IN_TARGET_SCHEMA} WHERE created > TIMESTAMP '2024-03-01 09:30:00.25' ORDER BY created, audit_id LIMIT 10
"""

LATEST_PER_ACCOUNT = """
SELECT * EXCLUDE (committed_at) FROM audit_source
QUALIFY created = max(created) OVER (PARTITION BY username, brand)
"""

_COMPARED_COLUMNS = (
    "audit_created_by_module",
    "brand",
    "category",
    "created",
    "created_by",
    "external_message",
    "internal_message",
    "locked_until",
    "unlock_by",
    "username",
)
_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN bool_or(s.{c} IS DISTINCT FROM t.{c}) THEN '{c}' END"
    for c in _COMPARED_COLUMNS
)

MISMATCHED_IDS = f"""
WITH compared AS (
    SELECT coalesce(s.audit_id, t.audit_id) AS audit_id, count(s.audit_id) AS source_rows,
        count(t.present) AS target_rows, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS differing
    FROM audit_source s FULL JOIN (SELECT *, true AS present FROM audit_target) t ON s.audit_id = t.audit_id
    GROUP BY 1
), judged AS (
    SELECT *, CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
        WHEN differing <> '' THEN 'changed' WHEN target_rows > 1 THEN 'repeated' END AS verdict
    FROM compared
)
SELECT audit_id, verdict, target_rows, CASE WHEN verdict = 'changed' THEN differing END AS changed_columns
FROM judged WHERE verdict IS NOT NULL
"""

COUNTS_PER_DAY = f"""
WITH s AS (
    SELECT datestamp, count(*) AS n, max(created) AS newest FROM ({SOURCE_IN_TARGET_SCHEMA}) GROUP BY 1
), t AS (
    SELECT datestamp, count(*) AS n, count(DISTINCT audit_id) AS ids, max(created) AS newest
    FROM ({NORMALIZED_TARGET}) GROUP BY 1
)
SELECT coalesce(s.datestamp, t.datestamp) AS datestamp, coalesce(s.n, 0) AS source_rows,
    coalesce(t.n, 0) AS target_rows, coalesce(t.ids, 0) AS target_keys,
    s.newest AS source_newest, t.newest AS target_newest,
    coalesce(s.n = t.n AND t.n = t.ids AND s.newest IS NOT DISTINCT FROM t.newest, false) AS in_sync
FROM s FULL JOIN t ON s.datestamp IS NOT DISTINCT FROM t.datestamp
"""

MISSED_ENTRIES = """
SELECT audit_id, created, committed_at,
    CASE WHEN created > TIMESTAMP '2024-02-29 23:59:59' THEN 'day'
        WHEN created > TIMESTAMP '2024-01-31 23:59:59' THEN 'month' ELSE 'full' END AS recovered_by
FROM audit_source s
WHERE (created IS NULL OR created <= TIMESTAMP '2024-03-01 09:30:00.25')
    AND NOT EXISTS (SELECT 1 FROM audit_target t WHERE t.audit_id = s.audit_id)
"""

ENTRIES_AT_RISK = """
SELECT audit_created_by_module, count(*) AS row_count,
    count(*) - count(*) FILTER (created > committed_at) AS at_risk_timestamp,
    count(*) - count(*) FILTER (created + INTERVAL 1 SECOND > committed_at::DATE) AS at_risk_day,
    count(*) - count(*) FILTER (created + INTERVAL 1 SECOND > date_trunc('month', committed_at::DATE - 1))
        AS at_risk_month,
    max(committed_at::DATE - created::DATE)::INT AS longest_delay_days
FROM audit_source GROUP BY audit_created_by_module
"""
