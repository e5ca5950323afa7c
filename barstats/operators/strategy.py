"""The hour-of-day strategy: daily trades, equity curves, drawdowns and the summary.

Every operator takes ``keys``, the columns that identify one series besides the hour of
day (the pair by default).  Extra keys such as a fee, a start date, a weekday or a
scenario let one plan evaluate many parameter sets side by side instead of running
one job per set.

All windows use one frame, ``partitionBy(*keys, hour_of_day).orderBy(trade_date)`` from
the first row to the current one, so the equity window, the peak window and the summary
aggregate share a single shuffle and sort.  A series holds one row per trading day, so
no window partition grows beyond the number of days in the history.

Rounding is part of the result: the daily growth factor is rounded before compounding,
each equity point is rounded from the exact running product (never from the previous
rounded point), and peak and drawdown use the rounded equity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barstats.functions.decimals import fee_multiplier, ratio_type, round_half_up
from barstats.operators.bars import tradeable

WIDE = "decimal(38,18)"
NON_POSITIVE_FACTOR = "growth factor at or below zero cannot be compounded"
# Places a double product is snapped to before the reported rounding: a product of
# rounded factors often lies exactly on a rounding midpoint, which the double's last-bit
# error would otherwise push to the wrong side.
SNAP_PLACES = 12


def series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, "hour_of_day").orderBy("trade_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)


def growth_factor(entry: Column, exit_: Column, fee_basis_points: int | Column,
                  report_decimals: int | Column) -> Column:
    """``exit * (1 - fee/10000) / entry`` rounded half away from zero.

    Multiplying by the exact ``decimal(5,4)`` fee multiplier first and dividing second keeps
    18 decimal places before the final rounding, so exact ties round correctly.
    """
    return round_half_up(exit_ * fee_multiplier(fee_basis_points) / entry, report_decimals)


def daily_trades(bars: DataFrame, fee_basis_points: int | Column = 0,
                 report_decimals: int | Column = 4, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """One trade per tradeable bar: buy at the first second's open, sell at the last second's close.

    A bar is tradeable when both boundary seconds were observed and the open is above 0;
    gaps are never filled.  ``fee_basis_points`` and ``report_decimals`` may be integers
    or columns (one value per row, e.g. from a scenario table).
    """
    factor = growth_factor(F.col("bar_open"), F.col("bar_close"), fee_basis_points, report_decimals)
    return bars.filter(tradeable(bars)).select(
        "key", *keys, "trade_date", "hour_of_day",
        F.col("bar_open").alias("entry_price"),
        F.col("bar_close").alias("exit_price"),
        factor.alias("growth_factor"),
        (factor - 1).cast(ratio_type(report_decimals)).alias("daily_return"),
    )


def guarded_log(factor: Column) -> Column:
    """Natural log of a growth factor; fails the job on a factor at or below zero."""
    return F.when(factor <= 0, F.raise_error(F.lit(NON_POSITIVE_FACTOR))) \
        .otherwise(F.log(factor.cast("double")))


def running_product(factor: Column, window) -> Column:
    """Exact running product of the factors (as a double log sum); NULL factors count as 1."""
    return F.exp(F.coalesce(F.sum(guarded_log(factor)).over(window), F.lit(0.0)))


def snapped(value: Column) -> Column:
    """A double as a decimal rounded to ``SNAP_PLACES`` places (within 1e-12 of the exact value)."""
    return F.round(value.cast(WIDE), SNAP_PLACES)


def equity_curve(trades: DataFrame, report_decimals: int | Column = 4,
                 keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Reinvested equity per series: each point is the running product rounded once."""
    product = running_product(F.col("growth_factor"), series_window(keys))
    cumulative = round_half_up(snapped(product), report_decimals)
    return trades.withColumn("cumulative_growth_factor", cumulative) \
        .withColumn("cumulative_return",
                    (F.col("cumulative_growth_factor") - 1).cast(ratio_type(report_decimals)))


def equity_drawdown_curve(curve: DataFrame, report_decimals: int | Column = 4,
                          keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Running peak of the rounded equity and the drawdown from it.

    The peak starts at the first day's equity, not at 1, so a first-day loss has
    drawdown 0 (it shows up as loss from start instead).
    """
    peak = F.max("cumulative_growth_factor").over(series_window(keys))
    with_peak = curve.withColumn("running_peak", peak)
    drawdown = round_half_up(F.col("cumulative_growth_factor") / F.col("running_peak") - 1, report_decimals)
    return with_peak.withColumn("drawdown", drawdown)


def exact_mean(values: Column, report_decimals: int | Column) -> Column:
    """Mean of the non-NULL values as an exact decimal quotient, rounded half up."""
    total = F.sum(values).cast("decimal(28,8)")
    count = F.count(values).cast("decimal(10,0)")
    return round_half_up(total / count, report_decimals)


def summarize_series(drawdowns: DataFrame, report_decimals: int | Column = 4,
                     keys: Sequence[str] = ("symbol",), extra: Sequence[Column] = ()) -> DataFrame:
    """Return and risk per series from its equity and drawdown rows."""
    deviation = F.stddev_samp(F.col("daily_return").cast("double"))
    return drawdowns.groupBy(*keys, "hour_of_day").agg(
        F.max_by("cumulative_return", "trade_date").alias("total_compounded_return"),
        exact_mean(F.col("daily_return"), report_decimals).alias("average_daily_return"),
        round_half_up(snapped(deviation), report_decimals).alias("daily_return_standard_deviation"),
        F.min("drawdown").alias("maximum_drawdown"),
        F.greatest(F.lit(0), -F.min("cumulative_return")).cast(ratio_type(report_decimals))
        .alias("maximum_loss_from_start"),
        F.min("daily_return").alias("worst_single_day_return"),
        F.count(F.lit(1)).cast(IntegerType()).alias("trading_days"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        *extra,
    )


SUMMARY_COLUMNS = (
    "hour_of_day", "total_compounded_return", "average_daily_return",
    "daily_return_standard_deviation", "maximum_drawdown", "maximum_loss_from_start",
    "worst_single_day_return", "trading_days", "first_trade_date", "last_trade_date",
)


def strategy_by_hour(trades: DataFrame, report_decimals: int | Column = 4, keys: Sequence[str] = ("symbol",),
                     extra: Sequence[Column] = (), extra_names: Sequence[str] = ()) -> DataFrame:
    """Compounded return, mean, deviation, drawdown, loss from start and worst day per series.

    ``extra`` aggregates over the series' trades follow under ``extra_names``.
    """
    curve = equity_curve(trades, report_decimals, keys)
    drawdowns = equity_drawdown_curve(curve, report_decimals, keys)
    return summarize_series(drawdowns, report_decimals, keys, extra).select(*keys, *SUMMARY_COLUMNS, *extra_names)


def windowed_statistics(trades: DataFrame, start_date: Column | str | None,
                        keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Recompound trades from a start date, unrounded, and round only the reported figures.

    Trades before ``start_date`` are removed before compounding, so equity restarts at
    that date.  ``start_date`` may be a date text, a column (one per row) or None for the
    whole history.  The figures are always rounded to 4 places.
    """
    if start_date is not None:
        start = F.to_date(F.lit(start_date)) if isinstance(start_date, str) else start_date
        trades = trades.filter(F.col("trade_date") >= start)
    window = series_window(keys)
    product = running_product(F.col("growth_factor"), window)
    curve = trades.withColumn("equity", product) \
        .withColumn("peak", F.max("equity").over(window))
    return curve.groupBy(*keys, "hour_of_day").agg(
        round_half_up(snapped(F.max_by("equity", "trade_date") - 1), 4).alias("total_compounded_return"),
        round_half_up(snapped(F.min(F.col("equity") / F.col("peak")) - 1), 4).alias("maximum_drawdown"),
        round_half_up(F.min("daily_return"), 4).alias("worst_single_day_return"),
        F.count(F.lit(1)).cast(IntegerType()).alias("trading_days"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )
