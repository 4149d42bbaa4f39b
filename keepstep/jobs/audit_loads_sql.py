"""DuckDB queries that compute the expected results of the audit loads."""

SOURCE_IN_TARGET_SCHEMA = "SELECT * EXCLUDE (committed_at), strftime(created, '%Y-%m-%d') AS datestamp FROM audit_source"
NORMALIZED_TARGET = (
    "SELECT * REPLACE (nullif(datestamp, '') AS datestamp) FROM audit_target"
)


def build_incremental_upsert_sql(lower_bound: str) -> str:
    """Build a query for the expected target after upserting records created after ``lower_bound``."""
    return f"""
    WITH batch AS ({SOURCE_IN_TARGET_SCHEMA} WHERE created > TIMESTAMP '{lower_bound}')
    {NORMALIZED_TARGET} t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.audit_id = t.audit_id)
    UNION ALL SELECT * FROM batch
    """


UPSERTED_SINCE_LAST_LOAD = build_incremental_upsert_sql("2024-03-01 09:30:00.25")
UPSERTED_SINCE_START_OF_DAY = build_incremental_upsert_sql("2024-02-29 23:59:59")
UPSERTED_SINCE_START_OF_MONTH = build_incremental_upsert_sql("2024-01-31 23:59:59")

APPENDED_SINCE_LAST_LOAD = f"""
{NORMALIZED_TARGET} UNION ALL {SOURCE_IN_TARGET_SCHEMA} WHERE created > TIMESTAMP '2024-03-01 09:30:00.25'
"""

ALL_DATED_ENTRIES = f"{SOURCE_IN_TARGET_SCHEMA} WHERE created > TIMESTAMP '1971-01-01'"

SCHEDULED_RUN_COUNTS = """
WITH RECURSIVE runs(run_at, reference_after, loaded_rows) AS (
    SELECT TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-01 09:30:00.25', 0::BIGINT
    UNION ALL
    SELECT r.run_at + INTERVAL 4 DAY, coalesce(max(s.created), r.reference_after), count(s.audit_id)
    FROM runs r LEFT JOIN audit_source s
        ON s.committed_at <= r.run_at + INTERVAL 4 DAY AND s.created > r.reference_after
    WHERE r.run_at < TIMESTAMP '2024-03-21'
    GROUP BY r.run_at, r.reference_after
), totals AS (
    SELECT *, (sum(loaded_rows) OVER (ORDER BY run_at))::BIGINT AS target_rows FROM runs
)
SELECT run_at, loaded_rows, reference_after, target_rows,
    (SELECT count(*) FROM audit_source
     WHERE committed_at <= run_at AND created > TIMESTAMP '2024-03-01 09:30:00.25') - target_rows AS missed_rows
FROM totals WHERE run_at > TIMESTAMP '2024-03-01'
"""

CATCH_UP_COUNTS = """
WITH RECURSIVE starts(round_no, first_created) AS (
    SELECT 1, min(created) FROM audit_source WHERE created > TIMESTAMP '1971-01-01'
    UNION ALL
    SELECT round_no + 1, min(created)
    FROM starts JOIN audit_source ON created >= first_created + INTERVAL 720 HOUR
    GROUP BY round_no
)
SELECT round_no, first_created, max(created) AS reference_after, count(*) AS loaded_rows,
    (sum(count(*)) OVER (ORDER BY round_no))::BIGINT AS target_rows
FROM starts JOIN audit_source ON created >= first_created AND created < first_created + INTERVAL 720 HOUR
GROUP BY round_no, first_created
"""

BACKFILLED_TARGET = f"""
WITH days(day) AS (
    VALUES ('2023-12-02'), ('2024-01-17'), ('2024-02-01'), ('2024-02-02'), ('2024-02-03'), ('2024-02-04'),
        ('2024-02-05'), ('2024-02-06'), ('2024-02-07')
)
{NORMALIZED_TARGET} t WHERE NOT EXISTS (SELECT 1 FROM days WHERE day = t.datestamp)
UNION ALL SELECT * FROM ({SOURCE_IN_TARGET_SCHEMA}) WHERE datestamp IN (SELECT day FROM days)
"""

DRIFTED_PARTITIONS = f"""
WITH stored AS ({NORMALIZED_TARGET}), wanted AS ({SOURCE_IN_TARGET_SCHEMA}), drifted AS (
    SELECT datestamp FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM wanted)
    UNION SELECT datestamp FROM (SELECT * FROM wanted EXCEPT ALL SELECT * FROM stored)
), counted AS (
    SELECT datestamp,
        (SELECT count(*) FROM stored s WHERE s.datestamp IS NOT DISTINCT FROM d.datestamp) AS rows_before,
        (SELECT count(*) FROM wanted w WHERE w.datestamp IS NOT DISTINCT FROM d.datestamp) AS rows_after
    FROM drifted d
)
SELECT *, CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'emptied' ELSE 'rewritten' END AS effect
FROM counted
"""

SINGLE_TARGET_PARTITION = "SELECT * FROM audit_target WHERE datestamp = '2024-02-06'"

TARGET_BY_MONTH = (
    f"SELECT *, strftime(created, '%Y-%m') AS monthstamp FROM ({NORMALIZED_TARGET})"
)
