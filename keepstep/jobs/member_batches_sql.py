"""DuckDB SQL for the expected results of the member batch jobs, excluding approximate ones."""

from keepstep.jobs.member_loads_sql import (
    STORED_TARGET,
    build_latest_rows_sql,
    build_upsert_sql,
)

LANDED_ROWS_WITH_BATCH_NO = """
SELECT usrname, id, brand, viplevel, vipstartdate, vipstatus,
    CASE WHEN try_cast(left(vipstartdate, 10) AS DATE)::VARCHAR = left(vipstartdate, 10)
        AND vipstartdate LIKE '____-__-__%' THEN left(vipstartdate, 10) END AS datestamp,
    batch_no
FROM vip_batches
"""
LANDED_ROWS = f"SELECT * EXCLUDE (batch_no) FROM ({LANDED_ROWS_WITH_BATCH_NO})"


def build_sequential_upsert_sql(batches_sql: str) -> str:
    """Build a query for the target after upserting each batch of ``batches_sql`` in ascending order."""
    last_batch_filter = "id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY id)"
    return build_upsert_sql(
        f"SELECT * EXCLUDE (batch_no) FROM ({batches_sql}) QUALIFY {last_batch_filter}"
    )


UPSERTED_BY_STRING_RULE = build_upsert_sql(
    f"{LANDED_ROWS} WHERE vipstartdate > '2024-03-01 09:30:00'"
)

UPSERTED_WITH_LATEST_ROWS = build_upsert_sql(build_latest_rows_sql(LANDED_ROWS))

TARGET_WITH_LANDED_ROWS = f"SELECT * FROM vip_target UNION ALL {LANDED_ROWS}"

PARTITIONED_TARGET_WITH_LANDED_ROWS = f"{STORED_TARGET} UNION ALL {LANDED_ROWS}"

PARTITIONS_OVERWRITTEN_BY_BATCHES = f"""
WITH batch AS ({LANDED_ROWS})
SELECT * FROM ({STORED_TARGET}) t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.datestamp IS NOT DISTINCT FROM t.datestamp)
UNION ALL SELECT * FROM batch
"""

_TARGET_WITH_SUPERSEDED_FLAG = f"""
SELECT *, EXISTS (SELECT 1 FROM vip_batches b WHERE b.id = t.id) AS superseded FROM ({STORED_TARGET}) t
"""

TARGET_WITHOUT_LANDED_IDS = f"SELECT * EXCLUDE (superseded) FROM ({_TARGET_WITH_SUPERSEDED_FLAG}) WHERE NOT superseded"

AFFECTED_PARTITION_ROWS = f"""
SELECT * FROM ({_TARGET_WITH_SUPERSEDED_FLAG}) QUALIFY bool_or(superseded) OVER (PARTITION BY datestamp)
"""

COUNTS_AFTER_EACH_BATCH = """
WITH history AS (
    SELECT id, batch_no::BIGINT AS added_by FROM vip_batches UNION ALL SELECT id, -9999999999 FROM vip_target
), lives AS (
    SELECT *, (SELECT min(batch_no) FROM vip_batches b WHERE b.id = h.id AND batch_no > added_by) AS removed_by
    FROM history h
), steps AS (
    SELECT DISTINCT batch_no FROM vip_batches
)
SELECT batch_no,
    count(*) FILTER (added_by = batch_no) AS added_rows,
    count(*) FILTER (removed_by = batch_no) AS removed_rows,
    count(DISTINCT id) - count(DISTINCT id) FILTER (added_by < batch_no) AS new_ids,
    count(*) FILTER (removed_by IS NULL OR removed_by > batch_no) AS total_rows,
    count(DISTINCT id) AS distinct_ids
FROM steps JOIN lives ON added_by <= batch_no
GROUP BY batch_no
"""

UPSERT_PLAN_PER_PARTITION = f"""
WITH t AS (
    SELECT datestamp, count(*) AS n, count(*) FILTER (superseded) AS removed FROM ({_TARGET_WITH_SUPERSEDED_FLAG}) GROUP BY 1
), b AS (
    SELECT datestamp, count(*) AS n FROM ({LANDED_ROWS}) GROUP BY 1
)
SELECT coalesce(t.datestamp, b.datestamp) AS datestamp, coalesce(t.n, 0) AS rows_before,
    coalesce(t.removed, 0) AS rows_removed, coalesce(b.n, 0) AS rows_added,
    rows_before - rows_removed + rows_added AS rows_after,
    CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'emptied'
        WHEN rows_removed > 0 THEN 'rewritten' WHEN rows_added > 0 THEN 'appended' ELSE 'untouched' END AS effect
FROM t FULL JOIN b ON t.datestamp IS NOT DISTINCT FROM b.datestamp
"""

CHANGE_TYPE_PER_ROW = f"""
WITH stored AS ({STORED_TARGET})
SELECT batch_no, usrname, id, brand, viplevel, vipstartdate, vipstatus, datestamp,
    CASE
        WHEN id IS NULL THEN 'no_key'
        WHEN NOT EXISTS (SELECT 1 FROM stored t WHERE t.id = b.id) THEN 'insert'
        WHEN EXISTS (
            SELECT 1 FROM stored t
            WHERE t.id = b.id AND t.usrname IS NOT DISTINCT FROM b.usrname
                AND t.brand IS NOT DISTINCT FROM b.brand AND t.viplevel IS NOT DISTINCT FROM b.viplevel
                AND t.vipstatus IS NOT DISTINCT FROM b.vipstatus
                AND t.vipstartdate IS NOT DISTINCT FROM b.vipstartdate
        ) THEN 'unchanged'
        WHEN EXISTS (
            SELECT 1 FROM stored t WHERE t.id = b.id AND t.datestamp IS NOT DISTINCT FROM b.datestamp
        ) THEN 'update'
        ELSE 'move'
    END AS change_kind
FROM ({LANDED_ROWS_WITH_BATCH_NO}) b
"""
