"""Trades of all pairs restated in one currency, so that their hours can be ranked together.

A pair quoted in another asset takes its rate from the pair of that asset and the currency.  Seconds
of rate pairs are reduced to one row per hour (the latest price at its first second, at its last
second and in the whole hour) before the latest known price is carried on from hour to hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barstats.functions.decimals import ratio_type, round_half_up
from barstats.operators.bars import with_hour_start
from barstats.operators.strategy import WIDE, strategy_by_hour

# Holds a price times a rate exactly and leaves 14 places for the quotient of two of them.
CONVERTED = "decimal(24,16)"


def rate_pairs(pairs: DataFrame, currency: str) -> DataFrame:
    """`symbol` and `rate_symbol` of every listed pair: NULL for pairs in the currency and where no pair gives a rate."""
    rates = pairs.filter(F.col("quote_asset") == currency).groupBy(F.col("base_asset").alias("quote_asset")) \
        .agg(F.min("symbol").alias("rate_symbol"))
    own = F.col("quote_asset") == currency
    return pairs.join(rates, "quote_asset", "left").select(
        "symbol", own.alias("in_currency"), F.when(~own, F.col("rate_symbol")).alias("rate_symbol"))


def symbols_without_rate(pairs: DataFrame, currency: str) -> DataFrame:
    return rate_pairs(pairs, currency).filter("not in_currency and rate_symbol is null").select("symbol")


def hourly_rates(seconds: DataFrame, wanted: DataFrame) -> DataFrame:
    """`opening` and `closing` (time and price) for each wanted `rate_symbol` and `hour_start_at`.

    They are the latest prices above 0 at or before the hour's first and last whole second; of several at
    one time, the highest.  NULL before the first price.
    """
    priced = with_hour_start(seconds.withColumnRenamed("symbol", "rate_symbol")
                             .filter((F.col("close") > 0) & F.col("event_at").isNotNull())
                             .join(wanted.select("rate_symbol").distinct(), "rate_symbol", "left_semi"))
    price = F.struct("event_at", F.col("close").alias("price"))
    last_second = F.col("hour_start_at") + F.expr("INTERVAL '59:59' MINUTE TO SECOND")
    hours = priced.groupBy("rate_symbol", "hour_start_at").agg(
        F.max(F.when(F.col("event_at") == F.col("hour_start_at"), price)).alias("at_first"),
        F.max(F.when(F.col("event_at") <= last_second, price)).alias("at_last"), F.max(price).alias("latest"))
    before = Window.partitionBy("rate_symbol").orderBy("hour_start_at").rowsBetween(Window.unboundedPreceding, -1)
    known = wanted.select("rate_symbol", "hour_start_at", F.lit(True).alias("wanted")).distinct() \
        .join(hours, ["rate_symbol", "hour_start_at"], "full_outer") \
        .withColumn("earlier", F.last("latest", ignorenulls=True).over(before))
    return known.filter("wanted").select("rate_symbol", "hour_start_at", F.coalesce("at_first", "earlier").alias("opening"),
                                         F.coalesce("at_last", "earlier").alias("closing"))


def _seconds_between(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later) / 1_000_000


def restated_trades(trades: DataFrame, seconds: DataFrame, pairs: DataFrame, currency: str) -> DataFrame:
    """The trades with growth factors in the currency and `rate_age`, the seconds since the older of the two rates used.

    Trades without a rate, or of a pair that is not listed, are left out.
    """
    hour = F.col("trade_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour_of_day"))
    listed = trades.join(rate_pairs(pairs, currency), "symbol").withColumn("hour_start_at", hour)
    own = listed.filter("in_currency").withColumn("rate_age", F.lit(0).cast("bigint"))
    foreign = listed.filter(F.col("rate_symbol").isNotNull())
    rated = foreign.join(hourly_rates(seconds, foreign), ["rate_symbol", "hour_start_at"]) \
        .filter(F.col("opening").isNotNull() & F.col("closing").isNotNull())
    bought, sold = F.col("entry_price") * F.col("opening.price"), F.col("exit_price") * F.col("closing.price")
    approximate = (sold.cast("double") / bought.cast("double")).cast(WIDE)
    factor = round_half_up(F.coalesce(sold.try_cast(CONVERTED) / bought.try_cast(CONVERTED), approximate), 4)
    last_second = F.col("hour_start_at") + F.expr("INTERVAL '59:59' MINUTE TO SECOND")
    age = F.greatest(_seconds_between(F.col("opening.event_at"), F.col("hour_start_at")),
                     _seconds_between(F.col("closing.event_at"), last_second))
    restated = rated.withColumn("growth_factor", factor).withColumn("daily_return", (factor - 1).cast(ratio_type(4))) \
        .withColumn("rate_age", F.floor(age).cast("bigint"))
    return own.select(*trades.columns, "rate_age").unionByName(restated.select(*trades.columns, "rate_age"))


def common_currency_ranking(trades: DataFrame, seconds: DataFrame, pairs: DataFrame, currency: str) -> DataFrame:
    """Return and drawdown of every pair and hour in one currency, ranked over all pairs."""
    summary = strategy_by_hour(restated_trades(trades, seconds, pairs, currency),
                               extra=[F.max("rate_age").alias("oldest_rate_seconds")], extra_names=("oldest_rate_seconds",))
    # one row per pair and hour of day, so the ranking fits one task whatever the feed's length
    best_first = Window.orderBy(F.col("total_compounded_return").desc_nulls_last(), "symbol", "hour_of_day")
    return summary.select("symbol", "hour_of_day", "total_compounded_return", "maximum_drawdown", "trading_days",
                          "oldest_rate_seconds", F.row_number().over(best_first).cast(IntegerType()).alias("position"))
