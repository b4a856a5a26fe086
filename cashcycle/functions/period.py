"""Period selection by any combination of calendar day, month and year."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcycle.functions.rules import date_lit, ts_lit


@dataclass(frozen=True)
class Period:
    """Optional day, month (1-12) and year; the given parts are ANDed.

    A month without a year matches that month in every year. With no part
    given the period is open and also admits rows whose date is NULL.
    """

    day: date | None = None
    month: int | None = None
    year: int | None = None

    @property
    def is_open(self) -> bool:
        return self.day is None and self.month is None and self.year is None


def _month_end(year: int, month: int) -> date:
    return date(year + (month == 12), month % 12 + 1, 1)


def _ranges(p: Period) -> list[tuple[date, date]]:
    """Half-open [lo, hi) date ranges implied by the period's parts."""
    out = []
    if p.day is not None:
        out.append((p.day, p.day + timedelta(days=1)))
    if p.year is not None and p.month is not None:
        out.append((date(p.year, p.month, 1), _month_end(p.year, p.month)))
    elif p.year is not None:
        out.append((date(p.year, 1, 1), date(p.year + 1, 1, 1)))
    return out


def period_condition(column: str, period: Period | None, is_timestamp: bool = True) -> Column | None:
    """The predicate for ``period`` on ``column``, or None for an open period.

    Day and year parts become half-open ranges on the raw column, which the
    parquet scan can use for row-group pruning; only a month without a year
    needs ``month()``.
    """
    if period is None or period.is_open:
        return None
    c = F.col(column)
    lit = ts_lit if is_timestamp else date_lit
    cond = F.lit(True)
    for lo, hi in _ranges(period):
        cond = cond & (c >= lit(lo)) & (c < lit(hi))
    if period.month is not None and period.year is None:
        cond = cond & (F.month(c) == F.lit(period.month))
    return cond


def filter_period(df: DataFrame, column: str, period: Period | None, is_timestamp: bool = True) -> DataFrame:
    cond = period_condition(column, period, is_timestamp)
    return df if cond is None else df.where(cond)


def orders_in_period(orders: DataFrame, period: Period | None) -> DataFrame:
    """Orders whose order date falls in the period: id and order_date."""
    return filter_period(orders.select("id", "order_date"), "order_date", period)
