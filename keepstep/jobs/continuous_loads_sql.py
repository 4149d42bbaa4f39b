"""DuckDB SQL for the expected results of the streaming loads once all input is processed."""

from keepstep.jobs import audit_loads_sql
from keepstep.jobs.member_batches_sql import (
    LANDED_ROWS_WITH_BATCH_NO,
    TARGET_WITH_LANDED_ROWS,
)
from keepstep.jobs.member_files_sql import PARSED_LINES
from keepstep.jobs.member_loads_sql import STORED_TARGET, build_latest_rows_sql

LAST_BATCH_PER_ID = f"""
WITH landed AS ({LANDED_ROWS_WITH_BATCH_NO})
SELECT * FROM (SELECT *, NULL::INT AS batch_no FROM ({STORED_TARGET}) UNION ALL SELECT * FROM landed) r
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT id, batch_no FROM landed) later
    WHERE later.id = r.id AND (r.batch_no IS NULL OR later.batch_no > r.batch_no)
)
"""

LAST_BATCH_PER_ID_AND_DAY = f"""
{LAST_BATCH_PER_ID} AND NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT datestamp, batch_no FROM landed) later
    WHERE later.datestamp IS NOT DISTINCT FROM r.datestamp AND (r.batch_no IS NULL OR later.batch_no > r.batch_no)
)
"""

LATEST_START_PER_ID = build_latest_rows_sql(TARGET_WITH_LANDED_ROWS)

AUDIT_WITH_MISSING_ENTRIES = f"""
{audit_loads_sql.NORMALIZED_TARGET}
UNION ALL
{audit_loads_sql.SOURCE_IN_TARGET_SCHEMA} s WHERE NOT EXISTS (SELECT 1 FROM audit_target t WHERE t.audit_id = s.audit_id)
"""

LINE_COUNTS_PER_FILE = f"""
SELECT file_name,
    count(*) FILTER (field_count >= 7) AS loaded_rows,
    count(*) FILTER (field_count < 7) AS rejected_rows,
    count(*) FILTER (field_count >= 7 AND coalesce(valid_id, 0) = 0) AS zero_ids,
    max(fields[5]) FILTER (field_count >= 7) AS newest_start
FROM ({PARSED_LINES}) GROUP BY file_name
"""

PROGRESS_PER_DAY = """
SELECT strftime(created, '%Y-%m-%d') AS datestamp, count(*) AS row_count,
    count(*) FILTER (committed_at::DATE > created::DATE) AS late_rows,
    max(created) AS newest_created, max(committed_at) AS last_commit
FROM audit_source GROUP BY 1
"""
