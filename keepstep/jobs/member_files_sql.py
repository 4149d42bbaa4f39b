"""DuckDB SQL for the expected results of the jobs that read the member exports."""

PARSED_LINES = """
SELECT *, len(fields)::INT AS field_count,
    CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS BIGINT) END AS valid_id
FROM (
    SELECT *, CASE WHEN rtrim(raw_line, ',') = '' THEN [] ELSE split(rtrim(raw_line, ','), ',') END AS fields
    FROM vip_lines
)
"""

MALFORMED_LINES = f"""
SELECT line_id, file_name, raw_line, field_count,
    CASE WHEN field_count < 7 THEN 'too_few_fields' WHEN field_count > 7 THEN 'too_many_fields'
        ELSE 'bad_id' END AS fault
FROM ({PARSED_LINES}) WHERE field_count <> 7 OR valid_id IS NULL
"""
