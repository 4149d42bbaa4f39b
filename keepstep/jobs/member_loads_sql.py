"""DuckDB SQL for the expected results of the member loads."""

STORED_TARGET = "SELECT * REPLACE (nullif(datestamp, '') AS datestamp) FROM vip_target"

SOURCE_IN_TARGET_SCHEMA = """
SELECT usrname, id, brand, viplevel, strftime(s.vipstartdate, '%Y-%m-%d %H:%M:%S') AS vipstartdate,
    vipstatus, strftime(s.vipstartdate, '%Y-%m-%d') AS datestamp
FROM vip_source s
"""

_PENDING_ROWS = f"{SOURCE_IN_TARGET_SCHEMA} WHERE s.vipstartdate > TIMESTAMP '2024-03-01 09:30:00.25'"


def build_upsert_sql(batch_sql: str, target_sql: str = STORED_TARGET) -> str:
    """Build a query for the result of upserting the rows of ``batch_sql`` into those of ``target_sql``."""
    return f"""
    WITH batch AS ({batch_sql})
    SELECT * FROM ({target_sql}) t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id)
    UNION ALL SELECT * FROM batch
    """


def build_latest_rows_sql(source_sql: str, group: str = "id") -> str:
    """Build a query for the rows of ``source_sql`` with the latest start date per ``group``."""
    return f"SELECT * FROM ({source_sql}) QUALIFY vipstartdate = max(vipstartdate) OVER (PARTITION BY {group})"


UPSERTED_SINCE_LAST_LOAD = build_upsert_sql(_PENDING_ROWS)

UPSERTED_WITH_ALL_DATED = build_upsert_sql(
    f"{SOURCE_IN_TARGET_SCHEMA} WHERE s.vipstartdate > TIMESTAMP '1971-01-01'"
)

PARTITIONS_OVERWRITTEN_BY_SOURCE = f"""
WITH batch AS ({SOURCE_IN_TARGET_SCHEMA})
SELECT * FROM ({STORED_TARGET}) t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id)
    AND NOT EXISTS (SELECT 1 FROM batch b WHERE b.datestamp IS NOT DISTINCT FROM t.datestamp)
UNION ALL SELECT * FROM batch
"""

LATEST_PER_ID = build_latest_rows_sql(
    f"SELECT * FROM vip_target UNION ALL {_PENDING_ROWS}"
)
LATEST_PER_DAY = build_latest_rows_sql(
    f"SELECT * FROM vip_target UNION ALL {_PENDING_ROWS}", "datestamp"
)

LATEST_PER_ID_AFTER_RERUN = build_latest_rows_sql(f"""
SELECT * FROM vip_target
UNION ALL
SELECT * FROM ({SOURCE_IN_TARGET_SCHEMA} WHERE s.vipstartdate > TIMESTAMP '2024-02-29 23:59:59') b
WHERE NOT EXISTS (
    SELECT 1 FROM vip_target t WHERE t.id IS NOT DISTINCT FROM b.id AND t.vipstartdate = b.vipstartdate
)
""")

LAPSED_MEMBERS_REDATED = build_upsert_sql("""
SELECT * REPLACE ('2024-03-20 06:00:00' AS vipstartdate, '2024-03-20' AS datestamp)
FROM vip_target WHERE vipstatus = 'Lapsed'
""")

CHECKS_AFTER_UPSERT = f"""
WITH sent AS ({_PENDING_ROWS}), loaded AS ({UPSERTED_SINCE_LAST_LOAD}), counts AS (
    SELECT
        (SELECT count(*) FROM sent) AS batch_rows,
        (SELECT count(*) FROM sent JOIN loaded USING (id, vipstartdate)) AS matched_pairs,
        (SELECT count(*) FROM sent SEMI JOIN loaded USING (id, vipstartdate)) AS found_rows,
        (SELECT count(*) FROM loaded) AS total_rows,
        (SELECT count(DISTINCT id) FROM loaded) AS distinct_ids
)
SELECT *, matched_pairs = batch_rows AS batch_found, total_rows = distinct_ids AS keys_unique FROM counts
"""

DUPLICATE_IDS = """
SELECT id, count(*) AS row_count,
    count(DISTINCT (usrname, brand, viplevel, vipstartdate, vipstatus, datestamp)) AS distinct_rows,
    count(DISTINCT coalesce(datestamp, '')) AS partition_count, max(vipstartdate) AS newest_start,
    count(*) FILTER (vipstartdate = newest) AS newest_rows
FROM (SELECT *, max(vipstartdate) OVER (PARTITION BY id) AS newest FROM vip_target WHERE id IS NOT NULL)
GROUP BY id HAVING count(*) > 1
"""
