"""DuckDB queries that compute the expected results of the configured load reports."""

_LOADS_WITH_REFERENCE_VALUE = r"""
SELECT l.*, CASE WHEN file_text <> '' THEN regexp_extract(file_text, '^[^\r\n]*') END AS reference_value
FROM load_settings l LEFT JOIN reference_files ON file_path = reference_file
"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

SETTINGS_VALIDATION_RESULTS = f"""
SELECT load_name,
    CASE WHEN fault IS NULL THEN
        CASE lower(partition_flag || ' ' || overwrite_flag)
            WHEN 'true false' THEN 'upsert' WHEN 'true true' THEN 'partition_overwrite'
            WHEN 'false false' THEN 'keep_latest' ELSE 'replace' END
    END AS load_mode,
    fault
FROM (
    SELECT *, CASE
        WHEN coalesce(source_table, '') = '' THEN 'source'
        WHEN coalesce(target_table, '') = '' THEN 'target'
        WHEN coalesce(lower(overwrite_flag), '') NOT IN ('true', 'false')
            OR coalesce(lower(partition_flag), '') NOT IN ('true', 'false') THEN 'flag'
        WHEN lower(partition_flag) = 'true' AND coalesce(partition_column, '') = '' THEN 'partition_column'
        WHEN lower(overwrite_flag) = 'true' THEN NULL
        WHEN coalesce(update_column, '') = '' THEN 'update_column'
        WHEN coalesce(selection_rule, '') NOT IN ('timestamp', 'int', 'double', 'string', 'day', 'month')
            THEN 'rule'
        WHEN reference_value IS NULL THEN 'reference'
    END AS fault
    FROM ({_LOADS_WITH_REFERENCE_VALUE})
)
"""

PENDING_BY_TIME = rf"""
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(reference_value, '{_TIMESTAMP_PATTERN}(\.\d{{1,6}})?')
        THEN try_cast(reference_value AS TIMESTAMP) END AS moment
    FROM ({_LOADS_WITH_REFERENCE_VALUE})
    WHERE source_table = 'audit_source' AND update_column = 'created'
        AND selection_rule IN ('timestamp', 'day', 'month')
), bounded AS (
    SELECT load_name, reference_value, CASE selection_rule
        WHEN 'timestamp' THEN moment
        WHEN 'day' THEN date_trunc('day', moment) - INTERVAL 1 SECOND
        ELSE date_trunc('month', moment - INTERVAL 1 DAY) - INTERVAL 1 SECOND END AS lower_bound
    FROM timed
)
SELECT load_name, reference_value, lower_bound,
    CASE WHEN lower_bound IS NOT NULL THEN count(created) END AS pending_rows, max(created) AS newest_pending
FROM bounded LEFT JOIN audit_source ON created > lower_bound
GROUP BY load_name, reference_value, lower_bound
"""

PENDING_BY_NUMBER = rf"""
WITH parsed AS (
    SELECT *, CASE
        WHEN selection_rule = 'int' AND regexp_full_match(reference_value, '[+-]?\d+')
            THEN try_cast(reference_value AS INT)
        WHEN selection_rule = 'double'
            AND regexp_full_match(reference_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(reference_value AS DOUBLE))
            THEN try_cast(reference_value AS DOUBLE)
    END AS number
    FROM ({_LOADS_WITH_REFERENCE_VALUE})
    WHERE source_table = 'wallet_source'
        AND selection_rule || ' ' || update_column IN ('int change_no', 'double change_epoch')
)
SELECT load_name, reference_value,
    CASE WHEN reference_value IS NOT NULL THEN number IS NOT NULL END AS well_formed,
    CASE WHEN reference_value IS NOT NULL THEN coalesce(number, 0) END AS lower_bound,
    CASE WHEN reference_value IS NOT NULL THEN (
        SELECT count(*) FROM wallet_source
        WHERE CASE selection_rule WHEN 'int' THEN change_no ELSE change_epoch END > coalesce(number, 0)
    ) END AS pending_rows
FROM parsed
"""

MAX_UPDATE_VALUES = f"""
SELECT 'audit_target' AS target_table, strftime(max(created), '%Y-%m-%d %H:%M:%S.%f') AS reference_value
FROM audit_target
UNION ALL
SELECT 'vip_target', max(vipstartdate) FROM vip_target
WHERE regexp_full_match(vipstartdate, '{_TIMESTAMP_PATTERN}') AND try_cast(vipstartdate AS TIMESTAMP) IS NOT NULL
UNION ALL
SELECT 'wallet_target', max(change_no)::VARCHAR FROM wallet_target
"""
