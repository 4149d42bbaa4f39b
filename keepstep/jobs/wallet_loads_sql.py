"""DuckDB SQL for the expected results of the wallet loads."""


def _build_upsert_sql(condition: str, columns: str = "* EXCLUDE (turnover)") -> str:
    return f"""
    WITH batch AS (SELECT {columns} FROM wallet_source WHERE {condition})
    SELECT * FROM wallet_target t
    WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id AND b.currency = t.currency)
    UNION ALL BY NAME SELECT * FROM batch
    """


def _build_cast_loss_sql(column: str, target_type: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, '{target_type}' AS target_type, count(given) AS filled_rows,
        count(given) - count(stored) AS refused_rows, count(*) FILTER (stored <> given) AS altered_rows
    FROM (SELECT {column} AS given, try_cast(round({column}, 2) AS {target_type}) AS stored FROM wallet_source)
    """


UPSERTED_BY_COUNTER = _build_upsert_sql("change_no > 800000000")
UPSERTED_WITH_TURNOVER = _build_upsert_sql("change_no > 800000000", "*")
UPSERTED_BY_LATER_COUNTER = _build_upsert_sql("change_no > 850000000")
UPSERTED_BY_CHANGE_TIME = _build_upsert_sql("change_epoch > 1709285400.25")

LATEST_PER_WALLET = """
SELECT * FROM wallet_target QUALIFY change_no = max(change_no) OVER (PARTITION BY id, currency)
"""

TARGET_WITHOUT_DELETED_WALLETS = """
SELECT * FROM wallet_target t
WHERE id IS NULL OR currency IS NULL
    OR EXISTS (SELECT 1 FROM wallet_source s WHERE s.id = t.id AND s.currency = t.currency)
"""

MATCHES_PER_MONTH = """
SELECT book_month, count(DISTINCT (id, currency)) FILTER (hit) AS matched_keys,
    count(*) FILTER (hit) AS matched_rows, count(*) AS total_rows
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM wallet_source s WHERE s.change_no > 800000000 AND s.id = t.id AND s.currency = t.currency
    ) AS hit
    FROM wallet_target t
)
GROUP BY book_month HAVING bool_or(hit)
"""

CAST_LOSSES_PER_COLUMN = f"""
{_build_cast_loss_sql("id", "int")} UNION ALL {_build_cast_loss_sql("balance", "decimal(9,2)")}
UNION ALL {_build_cast_loss_sql("change_no", "int")} UNION ALL {_build_cast_loss_sql("turnover", "decimal(18,2)")}
"""
