"""From landed lines to second bars, and from second bars to hourly (or other width) bars.

Plan shape at scale: removing repeats is a distinct aggregate (partial aggregation on the
map side collapses copies before the shuffle, so even a print copied a billion times costs
one row per map task); resampling is a second aggregate whose partial step runs in the
same stage.  Both shuffle keys contain the time, so no pair, hour or second can gather
more than its own rows; the rows with a NULL time, gathered into one bar per pair, are
pre-aggregated on the map side too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barstats.functions.decimals import HOUR_VOLUME, PRICE, SECOND_VOLUME
from barstats.functions.keys import hour_key, second_key
from barstats.functions.times import BAR_WIDTHS, bucket_start, hour_start, last_second_of

PRINT_COLUMNS = ("symbol", "open_time", "open", "high", "low", "close", "volume", "number_of_trades")
SECOND_BAR_COLUMNS = ("key", "symbol", "event_at", "open", "high", "low", "close", "volume",
                      "number_of_trades")
HOURLY_BAR_COLUMNS = (
    "key", "symbol", "trade_date", "hour_of_day", "hour_start_at", "bar_open", "bar_high",
    "bar_low", "bar_close", "volume", "first_observed_second_at", "last_observed_second_at",
    "observed_seconds", "trade_count", "has_open_boundary", "has_close_boundary",
)


def second_bars(landed: DataFrame) -> DataFrame:
    """One row per distinct print: repeats removed, prices cast, each second keyed.

    Prints are compared on symbol, open time, the four prices, volume and trade count as
    landed numbers (so ``42013.5`` equals ``42013.50000000``), before any rounding; NULL
    equals NULL.  Different prints of one second all stay and share a key.  Casting to
    ``decimal(18,8)`` rounds half away from zero and fails the job on overflow (ANSI).
    """
    return second_bars_from_prints(distinct_prints(landed))


def distinct_prints(landed: DataFrame) -> DataFrame:
    """Landed rows reduced to distinct prints, compared as landed numbers (NULL equals NULL)."""
    return landed.select(*PRINT_COLUMNS).distinct()


def second_bars_from_prints(prints: DataFrame) -> DataFrame:
    """Key each distinct print and cast its prices and volume to the second-bar types."""
    return prints.select(
        second_key(F.col("symbol"), F.col("open_time")).alias("key"),
        F.col("symbol"),
        F.col("open_time").alias("event_at"),
        *[F.col(name).cast(PRICE).alias(name) for name in ("open", "high", "low", "close")],
        F.col("volume").cast(SECOND_VOLUME).alias("volume"),
        F.col("number_of_trades"),
    )


def conflicting_second_prints(seconds: DataFrame) -> DataFrame:
    """Seconds of a pair held by two or more different prints."""
    return seconds.filter(F.col("event_at").isNotNull()) \
        .groupBy("symbol", "event_at") \
        .agg(F.count(F.lit(1)).alias("prints"), F.count_distinct("close").alias("distinct_closes")) \
        .filter(F.col("prints") >= 2)


def _bar_aggregates() -> list[Column]:
    return [
        F.min_by("open", "event_at").alias("bar_open"),
        F.max("high").alias("bar_high"),
        F.min("low").alias("bar_low"),
        F.max_by("close", "event_at").alias("bar_close"),
        F.sum("volume").cast(HOUR_VOLUME).alias("volume"),
        F.min("event_at").alias("first_observed_second_at"),
        F.max("event_at").alias("last_observed_second_at"),
        F.count(F.lit(1)).cast(IntegerType()).alias("observed_seconds"),
        F.sum("number_of_trades").cast(IntegerType()).alias("trade_count"),
    ]


def with_hour_start(seconds: DataFrame) -> DataFrame:
    """Second bars with the start of their hour, which stays as it is where it is already there."""
    if "hour_start_at" in seconds.columns:
        return seconds
    return seconds.withColumn("hour_start_at", hour_start(F.col("event_at")))


def hourly_bars(seconds: DataFrame, keys: Sequence[str] = ("symbol",), extra: Sequence[Column] = (),
                extra_names: Sequence[str] = ()) -> DataFrame:
    """Sparse hourly bars per pair: empty hours get no row.

    Open is the open of the earliest second and close the close of the latest, whatever
    the input order.  ``observed_seconds`` counts rows, not distinct seconds.  The flags
    say whether the first and last observed seconds are exactly the hour's first
    (``:00:00``) and last (``:59:59``) second.  Rows without a time form one extra bar per
    pair with NULL date, hour, times and flags.  ``extra`` aggregates of the hour's seconds are
    returned as further columns, named by ``extra_names``.
    """
    bars = with_hour_start(seconds).groupBy(*keys, "hour_start_at") \
        .agg(*_bar_aggregates(), *[column.alias(name) for column, name in zip(extra, extra_names, strict=True)])
    trade_date = F.to_date("hour_start_at")
    hour_of_day = F.hour("hour_start_at")
    return bars.select(
        hour_key(F.col("symbol"), trade_date, hour_of_day).alias("key"),
        *[c for c in keys],
        trade_date.alias("trade_date"),
        hour_of_day.alias("hour_of_day"),
        "hour_start_at", "bar_open", "bar_high", "bar_low", "bar_close", "volume",
        "first_observed_second_at", "last_observed_second_at", "observed_seconds", "trade_count",
        (F.col("first_observed_second_at") == F.col("hour_start_at")).alias("has_open_boundary"),
        (F.col("last_observed_second_at") == last_second_of(F.col("hour_start_at"), 3600))
        .alias("has_close_boundary"),
        *extra_names,
    )


def multi_width_bars(seconds: DataFrame, width: str) -> DataFrame:
    """Bars of ``width`` (``1m``, ``4h`` or ``1d``) per pair, aligned to UTC midnight.

    Rows without a time are left out.  The flags compare the first and last observed
    seconds with the bucket's first and last whole second.
    """
    seconds_in_bucket = BAR_WIDTHS[width]
    bars = seconds.filter(F.col("event_at").isNotNull()) \
        .withColumn("bucket_start", bucket_start(F.col("event_at"), width)) \
        .groupBy("symbol", "bucket_start").agg(*_bar_aggregates())
    return bars.select(
        "symbol", F.lit(width).alias("width"), "bucket_start", "bar_open", "bar_high", "bar_low",
        "bar_close", "volume", "observed_seconds", "trade_count",
        (F.col("first_observed_second_at") == F.col("bucket_start")).alias("has_open_boundary"),
        (F.col("last_observed_second_at") == last_second_of(F.col("bucket_start"), seconds_in_bucket))
        .alias("has_close_boundary"),
    )


def is_tradeable(bars_open_flag: Column, bars_close_flag: Column, bar_open: Column) -> Column:
    """Both boundary seconds observed and a positive open; NULL counts as not tradeable."""
    return F.coalesce(bars_open_flag & bars_close_flag & (bar_open > 0), F.lit(False))


def tradeable(bars: DataFrame) -> Column:
    return is_tradeable(bars["has_open_boundary"], bars["has_close_boundary"], bars["bar_open"])


def untradeable_hours(bars: DataFrame) -> DataFrame:
    """Dated hourly bars that cannot be traded, with each reason as a flag."""
    dated = bars.filter(F.col("trade_date").isNotNull())
    return dated.filter(~tradeable(dated)).select(
        "symbol", "trade_date", "hour_of_day", "observed_seconds",
        (~F.coalesce(F.col("has_open_boundary"), F.lit(False))).alias("missing_open_boundary"),
        (~F.coalesce(F.col("has_close_boundary"), F.lit(False))).alias("missing_close_boundary"),
        (~F.coalesce(F.col("bar_open") > 0, F.lit(False))).alias("non_positive_open"),
    )


def hour_coverage_profile(bars: DataFrame) -> DataFrame:
    """Per pair and hour of day: days with data, tradeable days and their share."""
    dated = bars.filter(F.col("trade_date").isNotNull())
    return dated.groupBy("symbol", "hour_of_day").agg(
        F.count(F.lit(1)).alias("days_with_data"),
        F.count_if(tradeable(dated)).alias("tradeable_days"),
        F.avg(F.col("observed_seconds").cast("double")).alias("mean_observed_seconds"),
    ).withColumn("tradeable_share", F.col("tradeable_days") / F.col("days_with_data"))


def listed_hours(pairs: DataFrame, period_start: str, period_end: str) -> DataFrame:
    """Every hour start of each pair's listed life inside ``[period_start, period_end)``.

    The hours are generated per pair with ``sequence``, so the work grows with pairs times
    hours and never gathers one pair's hours across tasks.
    """
    first = F.greatest(F.to_timestamp_ntz(F.lit(period_start)), F.col("listed_on").cast("timestamp_ntz"))
    end = F.to_timestamp_ntz(F.lit(period_end))
    stop = F.when(F.col("delisted_on").isNull(), end) \
        .otherwise(F.least(end, F.col("delisted_on").cast("timestamp_ntz")))
    span = pairs.select("symbol", first.alias("first_hour"), stop.alias("stop_at")) \
        .filter(F.col("first_hour") < F.col("stop_at"))
    last_hour = F.col("stop_at") - F.expr("INTERVAL 1 HOUR")
    return span.select("symbol", F.explode(
        F.sequence(F.col("first_hour"), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start_at"))


def missing_hours(pairs: DataFrame, bars: DataFrame, period_start: str, period_end: str) -> DataFrame:
    """Hours of each pair's listed life in the period that have no hourly bar at all."""
    seen = bars.filter(F.col("hour_start_at").isNotNull()).select("symbol", "hour_start_at")
    return listed_hours(pairs, period_start, period_end).join(seen, ["symbol", "hour_start_at"], "left_anti")
