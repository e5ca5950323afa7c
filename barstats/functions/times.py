"""UTC wall-clock time helpers for ``timestamp_ntz`` columns.

All helpers avoid ``date_trunc``, which returns a zoned timestamp and would make the
result depend on the session time zone; ``make_timestamp_ntz`` and ``hour`` do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A kline time as landing accepts it: date, blank or T, time, optional 1-6 fraction digits,
# and nothing after (``\z`` is the very end of the text, not just before a final line break).
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# The prefix every open time must start with: date, one blank, time.
DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

BAR_WIDTHS = {"1m": 60, "4h": 4 * 3600, "1d": 24 * 3600}


def parse_time(text: Column) -> Column:
    """Kline time text to ``timestamp_ntz``; NULL when NULL, malformed or not a real time."""
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))


def time_text_problem(text: Column) -> Column:
    """True when a non-NULL time text does not parse as landing defines it."""
    return text.isNotNull() & parse_time(text).isNull()


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def bucket_start(ts: Column, width: str) -> Column:
    """Start of the bucket of ``width`` (``1m``, ``4h`` or ``1d``) holding ``ts``, aligned to midnight."""
    if width == "1m":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                    F.minute(ts), F.lit(0))
    if width == "4h":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                    F.floor(F.hour(ts) / 4).cast("int") * 4, F.lit(0), F.lit(0))
    if width == "1d":
        return F.to_timestamp_ntz(F.to_date(ts).cast("string"))
    raise ValueError(f"unknown bar width {width!r}; expected one of {sorted(BAR_WIDTHS)}")


def last_second_of(start: Column, seconds: int) -> Column:
    """The last whole second of a bucket that starts at ``start`` and lasts ``seconds``."""
    return start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds - 1))


def first_of_month(ts: Column) -> Column:
    """First day of the month of ``ts`` as a date."""
    return F.trunc(F.to_date(ts), "month")


def wall_clock(value: datetime | None) -> Column:
    """A Python time as ``timestamp_ntz``; as text, so that the session zone does not shift it."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")
