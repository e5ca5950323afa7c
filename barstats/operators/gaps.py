"""Gaps in the feed: hours filled with the last known price, and times when no pair had a print."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barstats.operators.bars import with_hour_start


def gapless_hourly_bars(bars: DataFrame) -> DataFrame:
    """Hourly bars without a gap between each pair's first and last one.

    A missing hour takes the latest known close of the pair as its four prices and no volume.  Each
    bar produces the missing hours after it, so a gap of any length needs no further shuffle.
    """
    dated = bars.filter(F.col("trade_date").isNotNull())
    in_order = Window.partitionBy("symbol").orderBy("hour_start_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = dated.withColumn("known_close", F.last("bar_close", ignorenulls=True).over(so_far)) \
        .withColumn("next_start", F.lead("hour_start_at").over(in_order))
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.col("next_start") - hour, F.col("hour_start_at"))
    hours = known.select("*", F.explode(F.sequence("hour_start_at", last, hour)).alias("hour_at"))
    filled = F.col("hour_at") != F.col("hour_start_at")
    prices = [F.when(filled, F.col("known_close")).otherwise(F.col(name)).alias(name)
              for name in ("bar_open", "bar_high", "bar_low", "bar_close")]
    amounts = [F.when(filled, F.lit(0)).otherwise(F.col(name)).cast(dict(bars.dtypes)[name]).alias(name)
               for name in ("volume", "trade_count", "observed_seconds")]
    return hours.select("symbol", F.col("hour_at").alias("hour_start_at"), *prices, *amounts, filled.alias("filled"))


def feed_outages(seconds: DataFrame, min_minutes: int = 15) -> DataFrame:
    """Times longer than ``min_minutes`` in which no pair had a second bar, and how many pairs were active before.

    The seconds of all pairs are ordered hour by hour; between hours only their first and last seconds
    are compared.  A pair counts as active if it had a second bar in the 24 hours up to the silence.
    """
    dated = with_hour_start(seconds.filter(F.col("event_at").isNotNull()).select("symbol", "event_at"))
    moments = dated.select("hour_start_at", "event_at").distinct()
    within = moments.withColumn("next_seen_at", F.lead("event_at").over(Window.partitionBy("hour_start_at").orderBy("event_at")))
    hours = moments.groupBy("hour_start_at").agg(F.min("event_at").alias("first"), F.max("event_at").alias("last"))
    # one row per hour of the whole feed, whatever its number of pairs and lines
    between = hours.select(F.col("last").alias("event_at"), F.lead("first").over(Window.orderBy("hour_start_at")).alias("next_seen_at"))
    silent = within.select("event_at", "next_seen_at").unionByName(between) \
        .filter(F.col("next_seen_at") - F.col("event_at") > F.make_dt_interval(mins=F.lit(min_minutes)))
    silent = silent.select(F.col("event_at").alias("last_seen_at"), "next_seen_at")
    day = F.expr("INTERVAL 1 DAY")
    # each outage looks at the hours that its last day touches; a pair's first and last seconds there decide
    pair_hours = dated.groupBy("symbol", "hour_start_at").agg(F.min("event_at").alias("earliest"), F.max("event_at").alias("latest"))
    first_hour = F.make_timestamp_ntz(*[part("last_seen_at") for part in (F.year, F.month, F.dayofmonth, F.hour)], F.lit(0), F.lit(0))
    looked_at = silent.withColumn("hour_start_at", F.explode(F.sequence(first_hour - day, first_hour, F.expr("INTERVAL 1 HOUR"))))
    in_day = (F.col("latest") > F.col("last_seen_at") - day) & (F.col("earliest") <= F.col("last_seen_at"))
    active = looked_at.join(pair_hours, "hour_start_at").filter(in_day) \
        .groupBy("last_seen_at", "next_seen_at").agg(F.count_distinct("symbol").cast(IntegerType()).alias("active_pairs"))
    silence = F.expr("timestampdiff(MICROSECOND, last_seen_at, next_seen_at) div 1000000")
    return active.select("last_seen_at", "next_seen_at", silence.alias("silent_seconds"), "active_pairs")
