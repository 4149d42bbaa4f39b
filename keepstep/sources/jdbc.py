"""JDBC source that extracts a table over a single connection or with parallel partitioned reads."""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from decimal import Context, Decimal
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from keepstep.functions.rules import Rule
from keepstep.sources import small_files
from keepstep.sources.extract import UPDATE_VALUE, Increment

Value = int | float | Decimal | date | datetime | str

log = logging.getLogger(__name__)

_SPLIT_VALUE = "keepstep_split_value"

# A histogram bucket containing a split point is repeatedly divided into _BUCKETS sub-buckets until
# its row count is at most _TOLERANCE times the target partition size.
_BUCKETS = 32
_TOLERANCE = 0.04
_MAX_REFINEMENTS = 12

# JDBC driver class by URL prefix. A jar added at runtime doesn't register its driver automatically.
_DRIVER_CLASSES = {
    "jdbc:db2:": "com.ibm.db2.jcc.DB2Driver",
    "jdbc:mariadb:": "org.mariadb.jdbc.Driver",
    "jdbc:mysql:": "com.mysql.cj.jdbc.Driver",
    "jdbc:oracle:": "oracle.jdbc.OracleDriver",
    "jdbc:postgresql:": "org.postgresql.Driver",
    "jdbc:sqlserver:": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``jar`` is shipped to the executors; ``options`` are passed to Spark's JDBC reader."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver_class: str | None = None
    jar: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def properties(self) -> dict[str, str]:
        """Return the JDBC connection properties. Timestamps without a time zone are read without conversion."""
        matching_drivers = (
            name
            for prefix, name in _DRIVER_CLASSES.items()
            if self.url.startswith(prefix)
        )
        props = {
            "user": self.user,
            "password": self.password,
            "driver": self.driver_class or next(matching_drivers, None),
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return {name: value for name, value in props.items() if value is not None}


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC table source. The select list and the incremental filter are pushed down to the database.

    With a ``split_column``, the table is read in range partitions, one connection each. The split
    points are the ascending ``cuts`` if given; otherwise they are computed from ``connections``.
    Each connection sees its own snapshot, so split a table with concurrent writes on an immutable
    column, such as the primary key.
    """

    spark: SparkSession
    database: Database
    table: str
    split_column: str | None = None
    connections: int = 8
    cuts: Sequence[Value] | None = None

    def __post_init__(self) -> None:
        if self.connections < 1:
            raise ValueError(
                f"an extract needs at least one connection, not {self.connections}"
            )
        if jar := self.database.jar:
            if not small_files.exists(self.spark, jar):
                raise FileNotFoundError(f"no JDBC jar at {jar}")
            self.spark.sql(f'ADD JAR "{jar}"')

    def split_by_first(self, candidates: Sequence[str]) -> JdbcSource:
        """Return a copy of this source split on the first numeric, date or timestamp column in ``candidates``."""
        split_types = NumericType, DateType, TimestampType, TimestampNTZType
        eligible = {
            col.name.lower()
            for col in self._read(["*"], []).schema
            if isinstance(col.dataType, split_types)
        }
        split_column = next(
            (name for name in candidates if name.lower() in eligible), None
        )
        if split_column is None:
            log.warning(
                "%s is read through one connection; name a split_column to use more",
                self.table,
            )
        return replace(self, split_column=split_column)

    def extract(
        self, columns: str | None = None, increment: Increment | None = None
    ) -> DataFrame:
        """See ``Source.extract``."""
        select = [columns or f"{self.table}.*"]
        where = []
        if increment:
            select.append(f"{increment.update_column} AS {UPDATE_VALUE}")
            where = _increment_predicates(increment)
        if self.split_column is None:
            return self._read(select, where)

        if increment:
            max_value = self._read(
                [f"MAX({increment.update_column}) AS newest"], where
            ).first()[0]
            # Cap all partitions at the current maximum. Otherwise a partition read later could advance the
            # watermark past a concurrent update in one read earlier, and that row would never be loaded.
            where.append(
                _upper_bound_predicate(
                    increment.update_column, max_value, increment.rule
                )
            )

        split_points = self._find_cuts(where) if self.cuts is None else self.cuts
        return self._read_ranges(select, where, split_points).drop(_SPLIT_VALUE)

    def _find_cuts(self, where: list[str]) -> Sequence[Value]:
        """Find split points that give partitions of roughly equal row count.

        Histograms are computed in the database, so no source rows are fetched. Equal-width ranges would
        produce skewed partitions, because keys have gaps and timestamps cluster.
        """
        buckets = (
            self._histogram(where, [], None, None).collect()
            if self.connections > 1
            else []
        )
        if not buckets:
            return []
        if isinstance(buckets[0].lowest, str):
            raise ValueError(
                f"{self.split_column} is text, so the cuts between its ranges must be given"
            )
        for refinements_left in reversed(range(_MAX_REFINEMENTS)):
            running_totals = list(accumulate(int(bucket.n) for bucket in buckets))
            target_size = running_totals[-1] / self.connections
            split_indices = sorted(
                {
                    bisect_left(running_totals, step * target_size)
                    for step in range(1, self.connections)
                }
            )
            to_refine = [
                i
                for i in split_indices
                if buckets[i].n > _TOLERANCE * target_size
                and _equal_width_split_points(buckets[i])
            ]
            if not to_refine or not refinements_left:
                break
            edges = [None, *(bucket.highest for bucket in buckets[:-1]), None]
            histograms = (
                self._histogram(
                    where, _equal_width_split_points(buckets[i]), edges[i], edges[i + 1]
                )
                for i in to_refine
            )
            refined = reduce(DataFrame.union, histograms).collect()
            buckets = (
                sorted(
                    [
                        *refined,
                        *(
                            bucket
                            for i, bucket in enumerate(buckets)
                            if i not in to_refine
                        ),
                    ]
                )
                or buckets
            )
        return sorted({buckets[i].highest for i in split_indices})

    def _histogram(
        self,
        where: list[str],
        split_points: Sequence[Value],
        low: Value | None,
        high: Value | None,
    ) -> DataFrame:
        """Return the ``lowest`` and ``highest`` value and row count ``n`` per bucket defined by ``split_points``."""
        column = self.split_column
        bounds = {">": low, "<=": high}
        where = [*where, f"{column} IS NOT NULL"]
        where += [
            f"{column} {op} {sql_literal(bound)}"
            for op, bound in bounds.items()
            if bound is not None
        ]
        cases = " ".join(
            f"WHEN {column} <= {sql_literal(point)} THEN {i}"
            for i, point in enumerate(split_points, 1)
        )
        bucket_expr = f"CASE {cases} ELSE 0 END" if split_points else "0"
        subquery = self._query(
            [f"{column} AS {_SPLIT_VALUE}", f"{bucket_expr} AS bucket_no"], where
        )
        aggregates = f"MIN({_SPLIT_VALUE}) AS lowest, MAX({_SPLIT_VALUE}) AS highest, COUNT(*) AS n"
        return self._fetch(
            f"SELECT {aggregates} FROM ({subquery}) bucketed GROUP BY bucket_no"
        ).toDF("lowest", "highest", "n")

    def _read_ranges(
        self, select: list[str], where: list[str], split_points: Sequence[Value]
    ) -> DataFrame:
        select = [*select, f"{self.split_column} AS {_SPLIT_VALUE}"]
        return self._read(
            select, where, build_range_predicates(_SPLIT_VALUE, split_points)
        )

    def _read(
        self, select: list[str], where: list[str], predicates: list[str] | None = None
    ) -> DataFrame:
        return self._fetch(self._query(select, where), predicates)

    def _query(self, select: list[str], where: list[str]) -> str:
        return f"SELECT {', '.join(select)} FROM {self.table}" + (
            f" WHERE {' AND '.join(where)}" if where else ""
        )

    def _fetch(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url,
            f"({query}) extracted",
            predicates=predicates,
            properties=self.database.properties(),
        )


def build_range_predicates(column: str, split_points: Sequence[Value]) -> list[str]:
    """Build one SQL predicate per range defined by the ascending ``split_points``. Every row matches exactly one."""
    if not split_points:
        return ["1 = 1"]
    if not isinstance(split_points[0], str) and list(split_points) != sorted(
        split_points
    ):
        raise ValueError("the cuts must be in rising order")
    literals = [sql_literal(point) for point in split_points]
    inner_predicates = [
        f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(literals)
    ]
    return [
        f"({column} <= {literals[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} > {literals[-1]}",
    ]


def sql_literal(value: Value) -> str:
    """Format ``value`` as a portable SQL literal. Dates and timestamps use dialect-independent JDBC escape syntax."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value.isoformat()}'}}"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return f"{value:f}" if isinstance(value, Decimal) else repr(value)


def _equal_width_split_points(bucket: Row) -> list[Value]:
    """Return evenly spaced split points, each with at least one of the bucket's values on either side."""
    lowest = bucket.lowest
    highest = bucket.highest
    steps = range(1, _BUCKETS)
    if isinstance(lowest, int):
        split_points = {
            lowest + (highest - lowest) * step // _BUCKETS for step in steps
        }
    else:
        split_points = {lowest + (highest - lowest) / _BUCKETS * step for step in steps}
    return sorted(point for point in split_points if lowest <= point < highest)


def _upper_bound_predicate(column: str, max_value: Value | None, rule: Rule) -> str:
    """Build a SQL predicate for values up to ``max_value``, allowing for precision lost when Spark read it."""
    if max_value is None:
        return "1 = 0"
    if isinstance(max_value, datetime) and max_value < datetime.max:
        return f"{column} < {sql_literal(max_value + timedelta(microseconds=1))}"
    if isinstance(max_value, Decimal):
        ulp = Decimal(1).scaleb(max_value.as_tuple().exponent)
        return f"{column} < {sql_literal(Context(prec=80).add(max_value, ulp))}"
    is_unbounded = max_value == datetime.max or (
        isinstance(max_value, float) and not math.isfinite(max_value)
    )
    # The lexicographic maximum is not a valid upper bound if the rule orders the column differently.
    if is_unbounded or (isinstance(max_value, str) and rule is not Rule.STRING):
        return "1 = 1"
    return f"{column} <= {sql_literal(max_value)}"


def _increment_predicates(increment: Increment) -> list[str]:
    """Build SQL predicates for the increment. Spark's pushdown can't render TIMESTAMP_NTZ in every dialect."""
    rule = increment.rule
    parse_bound = (
        datetime.fromisoformat
        if rule.is_time
        else {Rule.INT: int, Rule.DOUBLE: float}.get(rule, str)
    )
    bounds = {">": increment.after, "<": increment.before}
    return [
        f"{increment.update_column} {op} {sql_literal(parse_bound(bound))}"
        for op, bound in bounds.items()
        if bound is not None
    ]
