"""Backtests beyond the fixed hour: chosen from past trades only, longer holdings, a portfolio, buy and hold.

All of them work on hourly bars or daily trades, so the delivered seconds are read once.  Choices of a
month come from running sums over earlier months; a series has one row per month or trading day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barstats.functions.decimals import ratio_type, round_half_up
from barstats.operators.reports import pick_best
from barstats.operators.strategy import growth_factor, guarded_log, snapped, strategy_by_hour


def _as_return(log_sum: Column) -> Column:
    """The compounded return of a sum of log factors, rounded once."""
    return round_half_up(snapped(F.exp(log_sum) - 1), 4)


def monthly_results(trades: DataFrame) -> DataFrame:
    """Log growth and trades per pair, hour of day and calendar month; a NULL factor counts as 1."""
    return trades.groupBy("symbol", "hour_of_day", F.trunc("trade_date", "month").alias("month")).agg(
        F.coalesce(F.sum(guarded_log(F.col("growth_factor"))), F.lit(0.0)).alias("log_growth"),
        F.count(F.lit(1)).cast(IntegerType()).alias("trading_days"))


def walk_forward_backtest(trades: DataFrame) -> DataFrame:
    """Per pair and month: the hour with the best return before that month, and its result in the month.

    A pair's months run from the one after its first trade to that of its last; months without
    trades are included.  Only trades dated before a month influence its choice.
    """
    monthly = monthly_results(trades)
    span = monthly.groupBy("symbol").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    hours = monthly.groupBy("symbol", "hour_of_day").agg(F.min("month").alias("since"))
    months = hours.join(span, "symbol").select(
        "symbol", "hour_of_day", F.explode(F.sequence("since", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = Window.partitionBy("symbol", "hour_of_day").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.join(monthly, ["symbol", "hour_of_day", "month"], "left") \
        .withColumn("past_return", _as_return(F.sum(F.coalesce("log_growth", F.lit(0.0))).over(before)))
    # an hour can be chosen from the month after its first trade on
    chosen = pick_best(known.filter(F.col("past_return").isNotNull()), ["symbol", "month"], F.col("past_return"))
    so_far = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.coalesce("log_growth", F.lit(0.0))
    return chosen.select(
        "symbol", "month", F.col("hour_of_day").alias("chosen_hour"), "past_return",
        F.coalesce("trading_days", F.lit(0)).alias("trading_days"), _as_return(growth).alias("month_return"),
        _as_return(F.sum(growth).over(so_far)).alias("cumulative_return"))


def portfolio_backtest(trades: DataFrame, choices: DataFrame, pairs: DataFrame) -> DataFrame:
    """One portfolio per quote asset: each day its money is split evenly over the trades of the chosen hours.

    choices: from ``walk_forward_backtest``.  Pairs that are not listed are left out.
    """
    month = F.trunc("trade_date", "month")
    counted = trades.withColumn("month", month) \
        .join(choices.select("symbol", "month", F.col("chosen_hour").alias("hour_of_day")), ["symbol", "month", "hour_of_day"]) \
        .join(pairs.select("symbol", "quote_asset"), "symbol")
    checked = F.exp(F.coalesce(guarded_log(F.col("growth_factor")), F.lit(0.0)))
    days = counted.groupBy("quote_asset", "trade_date").agg(
        F.count(F.lit(1)).cast(IntegerType()).alias("trades"), F.avg(checked).alias("factor"))
    so_far = Window.partitionBy("quote_asset").orderBy("trade_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = days.withColumn("equity", F.exp(F.sum(F.log("factor")).over(so_far))) \
        .withColumn("peak", F.max("equity").over(so_far))
    rounded = lambda value: round_half_up(snapped(value), 4)
    return curve.select("quote_asset", "trade_date", "trades", rounded(F.col("factor") - 1).alias("day_return"),
                        rounded(F.col("equity") - 1).alias("cumulative_return"),
                        rounded(F.col("equity") / F.col("peak") - 1).alias("drawdown"))


def holding_trades(bars: DataFrame, fee_basis_points: int = 0, report_decimals: int = 4) -> DataFrame:
    """One trade per pair, date, entry hour and same or later exit hour that can be bought and sold.

    A day's hours (at most 24) are gathered in one array and paired there.  ``hour_of_day`` is the exit hour.
    """
    can_buy = F.coalesce(F.col("has_open_boundary") & (F.col("bar_open") > 0), F.lit(False))
    can_sell = F.coalesce(F.col("has_close_boundary"), F.lit(False))
    hour = F.struct("hour_of_day", "bar_open", "bar_close", can_buy.alias("can_buy"), can_sell.alias("can_sell"))
    days = bars.filter(F.col("trade_date").isNotNull() & (can_buy | can_sell)) \
        .groupBy("symbol", "trade_date").agg(F.collect_list(hour).alias("hours"))
    entries = days.select("symbol", "trade_date", "hours", F.explode(F.filter("hours", lambda h: h["can_buy"])).alias("entry"))
    pairs = entries.select("symbol", "trade_date", "entry", F.explode(F.filter(
        "hours", lambda h: h["can_sell"] & (h["hour_of_day"] >= F.col("entry.hour_of_day")))).alias("exit"))
    factor = growth_factor(F.col("entry.bar_open"), F.col("exit.bar_close"), fee_basis_points, report_decimals)
    return pairs.select(
        "symbol", "trade_date", F.col("entry.hour_of_day").alias("entry_hour"), F.col("exit.hour_of_day").alias("hour_of_day"),
        factor.alias("growth_factor"), (factor - 1).cast(ratio_type(report_decimals)).alias("daily_return"))


def holding_window_search(bars: DataFrame, fee_basis_points: int = 0, report_decimals: int = 4) -> DataFrame:
    """Return and drawdown of every holding window within a day, ranked per pair."""
    trades = holding_trades(bars, fee_basis_points, report_decimals)
    summary = strategy_by_hour(trades, report_decimals, ("symbol", "entry_hour"))
    best_first = Window.partitionBy("symbol").orderBy(
        F.col("total_compounded_return").desc_nulls_last(), "entry_hour", "hour_of_day")
    return summary.select(
        "symbol", "entry_hour", F.col("hour_of_day").alias("exit_hour"), "total_compounded_return", "maximum_drawdown",
        "trading_days", F.row_number().over(best_first).cast(IntegerType()).alias("position"))


def buy_and_hold_comparison(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Each hour's strategy beside holding the asset from the hour's first purchase to its last sale.

    The held price is looked at once per hourly bar between the two, whatever its hour of day.
    """
    summary = strategy_by_hour(trades, extra=[F.min_by("entry_price", "trade_date").alias("bought_at"),
                                              F.max_by("exit_price", "trade_date").alias("sold_at")],
                               extra_names=("bought_at", "sold_at"))
    start = lambda day: F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.col("hour_of_day"), F.lit(0), F.lit(0))
    spans = summary.select("symbol", "hour_of_day", start("first_trade_date").alias("from"), start("last_trade_date").alias("to"))
    prices = bars.filter(F.col("bar_close") > 0).select("symbol", "hour_start_at", F.col("bar_close").cast("double").alias("price"))
    held = prices.join(spans, "symbol").filter(F.col("hour_start_at").between(F.col("from"), F.col("to")))
    so_far = Window.partitionBy("symbol", "hour_of_day").orderBy("hour_start_at") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falls = held.withColumn("peak", F.max("price").over(so_far)).groupBy("symbol", "hour_of_day") \
        .agg(round_half_up(snapped(F.min(F.col("price") / F.col("peak")) - 1), 4).alias("hold_drawdown"))
    hold_return = round_half_up(F.col("sold_at") / F.col("bought_at") - 1, 4)
    return summary.join(falls, ["symbol", "hour_of_day"], "left").select(
        "symbol", "hour_of_day", "total_compounded_return", "maximum_drawdown", hold_return.alias("hold_return"), "hold_drawdown",
        (F.col("total_compounded_return") > hold_return).alias("beats_holding"))
