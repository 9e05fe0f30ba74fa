"""Calendar periods used as job arguments and table partition keys."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


class Day(NamedTuple):
    year: int
    month: int
    day: int


class Month(NamedTuple):
    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse ``YYYY-MM`` or ``YYYY-MM-DD``. The day is validated, then discarded."""
        match = re.fullmatch(r"([0-9]{4})-([0-9]{2})(?:-([0-9]{2}))?", text)
        if match is None:
            raise ValueError(f"{text!r} is not a month: write YYYY-MM or YYYY-MM-DD")
        try:
            parsed_date = date(*map(int, match.groups(default="1")))
        except ValueError as error:
            raise ValueError(f"{text!r} is not a month: {error}") from None
        return cls(parsed_date.year, parsed_date.month)

    @classmethod
    def before(cls, day: date) -> Month:
        """Return the last complete month before ``day``."""
        return cls(day.year, day.month - 1) if day.month > 1 else cls(day.year - 1, 12)

    @property
    def quarter(self) -> Quarter:
        return Quarter(self.year, (self.month + 2) // 3)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


class Quarter(NamedTuple):
    year: int
    quarter: int

    @property
    def first_month(self) -> Month:
        return Month(self.year, 3 * self.quarter - 2)

    @property
    def last_month(self) -> Month:
        return Month(self.year, 3 * self.quarter)

    def __str__(self) -> str:
        return f"{self.year:04d}-Q{self.quarter}"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``start`` to ``end``. Either bound may be omitted."""

    start: Month | None = None
    end: Month | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the range starts in {self.start}, after its end in {self.end}"
            )

    @classmethod
    def parse(cls, start: str | None = None, end: str | None = None) -> MonthRange:
        return cls(
            *(None if bound is None else Month.parse(bound) for bound in (start, end))
        )

    @classmethod
    def only(cls, month: Month) -> MonthRange:
        return cls(month, month)

    def __contains__(self, period: Month | Quarter) -> bool:
        """Return whether a month is in the range, or a quarter overlaps it."""
        if isinstance(period, Quarter):
            first = period.first_month
            last = period.last_month
        else:
            first = last = period
        return (self.start or last) <= last and first <= (self.end or first)

    def predicate(self) -> Column:
        """Return a predicate for rows whose ``year`` and ``month`` are in the range."""
        year_month = expr("year * 100 + month")
        in_range = lit(True)
        if self.start:
            in_range &= year_month >= self.start.year * 100 + self.start.month
        if self.end:
            in_range &= year_month <= self.end.year * 100 + self.end.month
        return in_range


ALL_MONTHS = MonthRange()
