"""DuckDB SQL for the expected results of the Hive loads, where they differ from the other member loads."""

from keepstep.jobs.member_batches_sql import LANDED_ROWS
from keepstep.jobs.member_loads_sql import (
    SOURCE_IN_TARGET_SCHEMA,
    build_latest_rows_sql,
)

LATEST_OF_SOURCE_AND_LANDED_ROWS = build_latest_rows_sql(
    f"{SOURCE_IN_TARGET_SCHEMA} UNION ALL {LANDED_ROWS}"
)
