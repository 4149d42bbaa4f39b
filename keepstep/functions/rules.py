"""Selection rules that use a stored watermark to identify new source rows."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from keepstep.functions.numbers import decimal_number, finite_or_null, whole_number
from keepstep.functions.text import first_line
from keepstep.functions.times import parse_timestamp_strict, format_timestamp_micros


class Rule(StrEnum):
    """Incremental selection rule. A row is new if its update value is strictly greater than the lower bound.

    ``timestamp``, ``int``, ``double`` and ``string`` use the watermark as the bound. ``day`` and
    ``month`` apply a lookback window, so late-committed rows within that window are still loaded.
    """

    TIMESTAMP = "timestamp"
    INT = "int"
    DOUBLE = "double"
    STRING = "string"
    DAY = "day"
    MONTH = "month"

    @property
    def value_type(self) -> str:
        """The Spark type of this rule's watermarks and bounds."""
        return "timestamp_ntz" if self.is_time else self.value

    @property
    def is_time(self) -> bool:
        """Whether the update column is a timestamp."""
        return self in (Rule.TIMESTAMP, Rule.DAY, Rule.MONTH)

    @property
    def is_numeric(self) -> bool:
        """Whether the update column is numeric."""
        return self in (Rule.INT, Rule.DOUBLE)

    @property
    def overlaps(self) -> bool:
        """Whether a run re-reads rows loaded by the previous run."""
        return self in (Rule.DAY, Rule.MONTH)

    def parse(self, watermark: Column) -> Column:
        """Parse a watermark string into this rule's type. Return null if it is malformed."""
        if self.is_time:
            return parse_timestamp_strict(watermark)
        if self is Rule.INT:
            return whole_number(watermark, "int")
        if self is Rule.DOUBLE:
            return decimal_number(watermark)
        return watermark

    def lower_bound(self, watermark: Column) -> Column:
        """Return the exclusive lower bound for a watermark string.

        A malformed number defaults to zero, which reloads nearly everything. A malformed timestamp yields null.
        """
        value = self.parse(watermark)
        if self.is_numeric:
            return F.when(watermark.isNotNull(), F.coalesce(value, F.lit(0)))
        return self.step_back(value)

    def step_back(self, watermark: Column) -> Column:
        """Return the exclusive lower bound for a typed watermark, applying any lookback window.

        The month rule uses the previous day's month, so a run on the 1st re-reads the entire previous month.
        """
        if not self.overlaps:
            return watermark
        start_date = watermark.cast("date")
        if self is Rule.MONTH:
            start_date = F.trunc(F.date_sub(start_date, 1), "month")
        return start_date.cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")

    def comparable(self, update_value: Column) -> Column:
        """Cast an update value to this rule's comparison type. Unlike its watermark, a counter may exceed 32 bits."""
        return update_value.try_cast(
            "decimal(38, 9)" if self is Rule.INT else self.value_type
        )

    def next_reference(self, update_value: Column) -> Column:
        """Return an aggregate expression for the next watermark: the maximum update value as a string.

        NaN and infinity are ignored because no later row could exceed them.
        """
        max_value = F.max(self._remembered(update_value))
        return (
            format_timestamp_micros(max_value)
            if self.is_time
            else max_value.cast("string")
        )

    def may_recur(self, update_value: Column, watermark: Column) -> Column:
        """Check whether an extracted row may already have been loaded by the run that saved the ``watermark`` string.

        This can happen within a lookback window, or when the watermark cannot fully represent the update value:
        counters wider than 32 bits, fractions, NaN, nanoseconds and line breaks.
        """
        value = self._remembered(update_value)
        if self is Rule.STRING:
            return first_line(value.cast("string")) == watermark
        return F.coalesce(value <= self.parse(watermark), F.lit(True))

    def _remembered(self, update_value: Column) -> Column:
        """Reduce an update value to watermark precision. The string rule skips casting to keep source ordering."""
        if self is Rule.STRING:
            return update_value
        value = self.comparable(update_value)
        if self is Rule.INT:
            return F.floor(value)
        return finite_or_null(value) if self is Rule.DOUBLE else value
