"""Surrogate keys: lower-case hex MD5 of the key parts joined by ``-``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """MD5 of the parts' text joined by ``-``.

    NULL parts become empty text, because ``concat_ws`` would drop them and shift the
    remaining parts.
    """
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def second_key(symbol: Column, event_at: Column) -> Column:
    """Key of a second bar: ``SYMBOL-YYYY-MM-DD HH:MM:SS[.fraction]``.

    Spark writes a ``timestamp_ntz`` as text without trailing zeros in the fraction and
    without a fraction when it is zero, which is the key's format.
    """
    return surrogate_key(symbol, event_at)


def hour_key(symbol: Column, trade_date: Column, hour_of_day: Column) -> Column:
    """Key of an hourly bar: ``SYMBOL-YYYY-MM-DD-H`` with the hour unpadded."""
    return surrogate_key(symbol, trade_date, hour_of_day)
