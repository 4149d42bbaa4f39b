"""The source interface for full and incremental extracts, and a DataFrame-backed implementation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepstep.functions.rules import Rule
from keepstep.operators.shaping import select_from

# Extra column that holds the update column's value in every incremental extract, regardless of the select list.
UPDATE_VALUE = "keepstep_update_value"


@dataclass(frozen=True)
class Increment:
    """Bounds of an incremental extract: ``update_column > after`` and, if given, ``update_column < before``.

    The bounds are string representations of values of the rule's type.
    """

    update_column: str
    rule: Rule
    after: str
    before: str | None = None


class Source(Protocol):
    """A table that loads can extract from."""

    def extract(
        self, columns: str | None = None, increment: Increment | None = None
    ) -> DataFrame:
        """Select ``columns`` (all by default) from the full table, or from the rows within ``increment``.

        ``columns`` is a select list in the source's SQL dialect. An incremental extract also includes
        ``UPDATE_VALUE``, the value that was compared against the bounds.
        """


@dataclass(frozen=True)
class FrameSource:
    """A DataFrame-backed source that Spark reads natively, such as a catalog table or landed files."""

    rows: DataFrame

    def extract(
        self, columns: str | None = None, increment: Increment | None = None
    ) -> DataFrame:
        """See ``Source.extract``. Both the filter and the projection are pushed down to the scan."""
        if increment is None:
            return (
                select_from(self.rows, f"SELECT {columns} FROM")
                if columns
                else self.rows
            )
        df = select_from(
            self.rows,
            f"SELECT {columns or '*'}, {increment.update_column} AS {UPDATE_VALUE} FROM",
        )
        update_value = F.col(UPDATE_VALUE)
        value_type = increment.rule.value_type
        if "string" in (dict(df.dtypes)[UPDATE_VALUE], value_type):
            df = df.withColumn(UPDATE_VALUE, increment.rule.comparable(update_value))
        df = df.filter(update_value > F.lit(increment.after).cast(value_type))
        if increment.before is not None:
            df = df.filter(update_value < F.lit(increment.before).cast(value_type))
        return df
