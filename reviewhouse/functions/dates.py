"""Date parsing, date parts and the season rule of the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month-first log dates: exactly two-digit month, two-digit day and four-digit year.
LOG_DATE_PATTERN = "^[0-9]{2}-[0-9]{2}-[0-9]{4}\\z"

# Season boundaries as (first month, first day, last month, last day), inclusive.
SEASONS = (
    ("spring", (3, 21), (6, 21)),
    ("summer", (6, 22), (9, 23)),
    ("autumn", (9, 24), (12, 21)),
)
DEFAULT_SEASON = "winter"
SEASON_YEAR = 2021


def parse_date_expr(text: Column, fmt: str = "MM-dd-yyyy", pattern: str | None = LOG_DATE_PATTERN) -> Column:
    """Parse ``text`` with ``fmt``; anything that is not a real date of that exact shape is NULL."""
    parsed = F.try_to_date(text, fmt)
    if pattern is None:
        return parsed
    return F.when(text.rlike(pattern), parsed)


def parse_dates(df: DataFrame, col: str, out: str, fmt: str = "MM-dd-yyyy") -> DataFrame:
    return df.withColumn(out, parse_date_expr(F.col(col), fmt))


def add_date_parts(df: DataFrame, col: str, parts: tuple[str, ...] = ("day", "month", "year")) -> DataFrame:
    """Add 64-bit day-of-month, month and/or year columns of a date or timestamp column."""
    fns = {"day": F.dayofmonth, "month": F.month, "year": F.year}
    for part in parts:
        df = df.withColumn(part, fns[part](F.col(col)).cast("long"))
    return df


def season_expr(date: Column, year: int | None = SEASON_YEAR) -> Column:
    """Season of ``date`` by inclusive ranges of ``year`` (or of the date's own year when None)."""
    y = F.year(date) if year is None else F.lit(year)
    expr = None
    for name, (m1, d1), (m2, d2) in SEASONS:
        cond = date.between(F.make_date(y, F.lit(m1), F.lit(d1)), F.make_date(y, F.lit(m2), F.lit(d2)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEASON))


def add_season(df: DataFrame, col: str, year: int | None = SEASON_YEAR, out: str = "season") -> DataFrame:
    return df.withColumn(out, season_expr(F.col(col), year))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with the wall-clock value of ``value`` in every session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less time to another by the calendar, whatever the session's time zone."""
    def of_day(at: Column) -> Column:
        seconds = F.date_part(F.lit("SECOND"), at)
        return (F.hour(at) * 3600 + F.minute(at) * 60) * F.lit(1_000_000).cast("bigint") + (seconds * 1_000_000).cast("bigint")

    days = F.date_diff(F.to_date(end), F.to_date(start))
    return days * F.lit(86_400_000_000) + of_day(end) - of_day(start)
