"""Risk while the money is invested: drawdown at every second held, and trades with a loss limit.

The seconds of a pair are never ordered as a whole.  A window over one hour (at most its 3,600
seconds and their conflicting prints) adds what depends on their order, and the aggregate that makes
the hourly bar keeps a short summary of it: lowest and highest price, deepest fall, new lows.  The
summaries of a series, one per trading day, are then combined in order.  A value v at a moment with
earlier peaks a and b has the fall v / max(a, b) = min(v / a, v / b), which is why a day's own fall and
its lowest price are enough to continue any history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barstats.functions.decimals import fee_multiplier, round_half_up
from barstats.operators.bars import hourly_bars, with_hour_start
from barstats.operators.reports import positions
from barstats.operators.strategy import (
    daily_trades,
    equity_curve,
    equity_drawdown_curve,
    growth_factor,
    guarded_log,
    snapped,
    strategy_by_hour,
)

LOSS_LIMITS = (25, 50, 100, 200)


def _priced() -> Column:
    return F.when(F.col("close") > 0, F.col("close"))


def _within_hour():
    """Seconds of one pair and hour in order; different prints of one second count at once."""
    return Window.partitionBy("symbol", "hour_start_at").orderBy("event_at") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)


def hours_with_falls(seconds: DataFrame) -> DataFrame:
    """Hourly bars with their priced seconds, lowest and highest close, and deepest fall from an earlier close."""
    dated = with_hour_start(seconds.filter(F.col("event_at").isNotNull()))
    peaks = dated.withColumn("peak_close", F.max(_priced()).over(_within_hour()))
    return hourly_bars(peaks, extra=[
        F.count(_priced()), F.min(_priced()), F.max(_priced()),
        F.min(_priced().cast("double") / F.col("peak_close").cast("double"))],
        extra_names=("priced_rows", "lowest", "highest", "deepest"))


def open_position_drawdown(seconds: DataFrame) -> DataFrame:
    """Maximum drawdown per pair and hour over every second held, beside the one at the daily sales.

    The peak starts at the first value of the series, not at 1, and carries over from day to day.
    """
    trades = daily_trades(hours_with_falls(seconds), keys=("symbol", "priced_rows", "lowest", "highest", "deepest"))
    series = equity_drawdown_curve(equity_curve(trades))
    earlier = Window.partitionBy("symbol", "hour_of_day").orderBy("trade_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    invested = F.exp(F.coalesce(F.sum(guarded_log(F.col("growth_factor"))).over(earlier), F.lit(0.0)))
    valued = series.withColumn("units", invested / F.col("entry_price").cast("double"))
    earlier_peak = F.max(F.col("units") * F.col("highest")).over(earlier)
    falls = valued.withColumn("fall", F.least(F.col("deepest"), F.col("units") * F.col("lowest") / earlier_peak))
    hours = falls.groupBy("symbol", "hour_of_day").agg(
        round_half_up(snapped(F.min("fall") - 1), 4).alias("open_drawdown"),
        F.min("drawdown").alias("sale_drawdown"),
        F.sum("priced_rows").alias("priced_rows"))
    position = positions(hours, ["symbol"], F.col("open_drawdown")).cast(IntegerType())
    return hours.withColumn("position", position)


def hours_with_lows(seconds: DataFrame) -> DataFrame:
    """Hourly bars with ``lows``: each second whose lowest close is below all earlier ones of the hour, and that close."""
    dated = with_hour_start(seconds.filter(F.col("event_at").isNotNull()))
    in_order = Window.partitionBy("symbol", "hour_start_at").orderBy("event_at")
    lows = dated.withColumn("low_so_far", F.min(_priced()).over(_within_hour()))
    lows = lows.withColumn("earlier_low", F.lag("low_so_far").over(in_order))
    is_new = F.col("earlier_low").isNull() | (F.col("low_so_far") < F.col("earlier_low"))
    new_low = F.when(F.col("low_so_far").isNotNull() & is_new, F.struct("event_at", F.col("low_so_far").alias("price")))
    return hourly_bars(lows, extra=[F.array_sort(F.collect_list(new_low))], extra_names=("lows",))


def stop_loss_backtest(seconds: DataFrame, limits: Sequence[int] = LOSS_LIMITS) -> DataFrame:
    """The strategy per loss limit (in basis points), pair and hour, beside the one without a limit.

    A trade is sold at the first second whose close has lost the limit or more since the purchase,
    at that close; of several prints in that second, the lowest.
    """
    trades = daily_trades(hours_with_lows(seconds), keys=("symbol", "lows"))
    limit = F.col("limit_basis_points")
    # the NULL limit is the strategy without one
    series = trades.withColumn("limit_basis_points", F.explode(F.array(*[F.lit(n) for n in (None, *limits)]).cast("array<int>")))
    threshold = F.col("entry_price") * fee_multiplier(limit)
    stopped = series.withColumn("threshold", threshold) \
        .withColumn("stop", F.get(F.filter("lows", lambda low: low["price"] <= F.col("threshold")), F.lit(0)))
    sold = F.coalesce(F.col("stop.price"), F.col("exit_price"))
    factor = growth_factor(F.col("entry_price"), sold, 0, 4)
    rerun = stopped.withColumn("growth_factor", factor).withColumn("daily_return", (factor - 1).cast("decimal(18,4)"))
    keys = ("symbol", "limit_basis_points")
    summary = strategy_by_hour(rerun, keys=keys, extra=[F.count("stop").cast(IntegerType()).alias("stopped_days")],
                               extra_names=("stopped_days",))
    unlimited = F.max(F.when(limit.isNull(), F.col("total_compounded_return"))) \
        .over(Window.partitionBy("symbol", "hour_of_day"))
    return summary.withColumn("return_without_limit", unlimited).filter(limit.isNotNull()).select(
        "limit_basis_points", "symbol", "hour_of_day", "total_compounded_return", "maximum_drawdown", "trading_days",
        "stopped_days", "return_without_limit")
