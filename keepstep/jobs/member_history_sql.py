"""DuckDB SQL for the expected contents of the member history table."""

VERSIONS_WITH_END_TIMES = """
WITH versions AS (
    SELECT * FROM (
        SELECT usrname, id, brand, viplevel, vipstartdate, vipstatus FROM vip_target
        UNION SELECT usrname, id, brand, viplevel, vipstartdate, vipstatus FROM vip_batches
    )
    WHERE id IS NOT NULL AND strftime(try_cast(vipstartdate AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = vipstartdate
), periods AS (
    SELECT *, lead(vipstartdate) OVER (PARTITION BY id ORDER BY vipstartdate) AS valid_to
    FROM (SELECT DISTINCT id, vipstartdate FROM versions)
)
SELECT * FROM versions JOIN periods USING (id, vipstartdate)
"""
