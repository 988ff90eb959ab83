"""The time axis of the lifetime value model, and its split into training and test periods.

The axis has one entry per month, so its size depends on the date range rather than the data
volume. It is embedded in query plans as a literal, which avoids a join in every customer job.
"""

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, call_function, col, get, lit, when

from growthmill.functions.documents import nested_literal
from growthmill.functions.times import date_literal, month_gap

Axis = Literal["observed", "calendar"]

HOLDOUT_PERIODS = 5

_WORD_BITS = 64
_MAX_MASK_WORDS = 16


def _month_range(start: date, end: date) -> list[date]:
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


@dataclass(frozen=True)
class Periods:
    """Consecutive periods, represented by month start dates in ascending order."""

    months: tuple[date, ...]

    def __len__(self) -> int:
        return len(self.months)

    def as_array(self) -> Column:
        """Return the months as an array literal."""
        return nested_literal(self.months, "array<date>")

    def number(self, month: Column | str) -> Column:
        """Return the zero-based period index of a month, or null if it is not on the axis."""
        if not self.months:
            return lit(None).cast("int")
        index_by_month = {period: index for index, period in enumerate(self.months)}
        index_by_offset = [
            index_by_month.get(m) for m in _month_range(self.months[0], self.months[-1])
        ]
        offset = month_gap(date_literal(self.months[0]), month)
        return get(nested_literal(index_by_offset, "array<int>"), offset)

    def covers(self, month_column: str) -> Column:
        """Return whether a month is between the first and last periods, inclusive."""
        if not self.months:
            return lit(False)
        return col(month_column).between(
            date_literal(self.months[0]), date_literal(self.months[-1])
        )

    def count_distinct(self, period_number: Column) -> Column:
        """Return an aggregate expression that counts the distinct period numbers in a group.

        Uses a bitmask with one bit per period to avoid the extra shuffle of ``count(distinct)``.
        Falls back to ``count(distinct)`` only if outlier dates make the axis too long for the mask.
        """
        if len(self) > _MAX_MASK_WORDS * _WORD_BITS:
            return F.count_distinct(period_number).cast("int")
        bit = call_function(
            "shiftleft", lit(1).cast("long"), period_number % _WORD_BITS
        )
        masks = [
            bit_or(
                when(
                    period_number.between(start, start + _WORD_BITS - 1), bit
                ).otherwise(0)
            )
            for start in range(0, len(self), _WORD_BITS)
        ]
        return sum(map(bit_count, masks), lit(0))


def period_index(activity: DataFrame, axis: Axis = "observed") -> Periods:
    """Return the months with purchases, or every month in their range for the ``calendar`` axis."""
    if axis not in ("observed", "calendar"):
        raise ValueError(f"axis must be 'observed' or 'calendar', not {axis!r}")
    months = sorted(row.month for row in activity.select("month").distinct().collect())
    if axis == "calendar" and months:
        months = _month_range(months[0], months[-1])
    return Periods(tuple(months))


@dataclass(frozen=True)
class Split:
    """A chronological split into training and test periods."""

    training: Periods
    test: Periods


def split_periods(
    periods: Periods,
    first_cohort: date,
    holdout: int = HOLDOUT_PERIODS,
    dropped: int = 1,
) -> Split:
    """Split periods into a training set starting at ``first_cohort`` and ``holdout`` test periods.

    The last ``dropped`` periods are excluded first: one by default, as the latest month is partial.
    """
    if holdout < 1 or dropped < 0:
        raise ValueError(
            "the holdout must be positive and the dropped periods not negative"
        )
    usable_months = periods.months[: max(len(periods) - dropped, 0)]
    training_months = tuple(
        month for month in usable_months[:-holdout] if month >= first_cohort
    )
    return Split(Periods(training_months), Periods(usable_months[-holdout:]))
