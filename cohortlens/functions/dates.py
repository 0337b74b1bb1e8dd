"""Date parsing and formatting for configuration values and run stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_space


def parse_free_date(col: Column, formats: Sequence[str]) -> Column:
    """Parse free-form date text with the first matching format; NULL when none matches.

    Surrounding white space is ignored; a blank value is NULL.
    """
    text = F.nullif(strip_space(col), F.lit(""))
    attempts = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.to_date(F.coalesce(*attempts))


def add_years(date: Column, years: int) -> Column:
    """Calendar years later; 29 February lands on 28 February."""
    return F.add_months(date, 12 * years)


def shift_hours(ts: Column, hours: int) -> Column:
    """A timestamp moved by a fixed number of hours, with no daylight-saving rule."""
    return ts + F.make_dt_interval(hours=F.lit(hours))


def wall_clock(moment: dt.datetime) -> Column:
    """A naive date and time as a column, whatever the time zones of Python and the session."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _micros_between(later: Column, earlier: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later)


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down; NULL if either is NULL."""
    return F.floor(_micros_between(later, earlier) / F.lit(86_400_000_000)).cast("long")


def whole_hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down."""
    return F.floor(_micros_between(later, earlier) / F.lit(3_600_000_000)).cast("long")


def week_start(ts: Column) -> Column:
    """The Monday of the calendar week holding ``ts``."""
    return F.date_trunc("week", ts).cast("date")
