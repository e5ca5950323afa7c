"""Answers and rankings over the per-hour strategy summary.

The summary holds at most 24 rows per series, so every ranking here is a window over at
most 24 rows per partition; ties go to the lower hour and a NULL metric never wins over
a value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barstats.operators.strategy import daily_trades, strategy_by_hour, windowed_statistics

Q1 = "Q1: biggest compounded return"
Q2 = "Q2: lowest maximum losses (shallowest max drawdown)"

# The three documented readings of "lowest losses" and whether a higher value is better.
LOSS_METRICS = {
    "maximum_drawdown": True,
    "worst_single_day_return": True,
    "maximum_loss_from_start": False,
}

ANSWER_COLUMNS = ("question", "hour_of_day", "headline_metric", "trading_days",
                  "first_trade_date", "last_trade_date")


def first_by(metric: Column, higher_is_better: bool | Column = True) -> list[Column]:
    """Sort order picking the best value first, then the lower hour; NULLs last."""
    if isinstance(higher_is_better, bool):
        ordered = metric.desc_nulls_last() if higher_is_better else metric.asc_nulls_last()
        return [ordered, F.col("hour_of_day").asc()]
    signed = F.when(higher_is_better, metric).otherwise(-metric)
    return [signed.desc_nulls_last(), F.col("hour_of_day").asc()]


def pick_best(rows: DataFrame, group: Sequence[str], metric: Column,
              higher_is_better: bool | Column = True) -> DataFrame:
    """The best row of each group."""
    window = Window.partitionBy(*group).orderBy(*first_by(metric, higher_is_better))
    return rows.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def positions(rows: DataFrame, group: Sequence[str], metric: Column) -> Column:
    """1 for the highest metric within the group, then 2, 3, ... without gaps."""
    return F.row_number().over(Window.partitionBy(*group).orderBy(*first_by(metric)))


def strategy_answers(summary: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Q1 (highest compounded return) and Q2 (shallowest maximum drawdown) per series.

    Two rows per series that has any summary row, even when one hour wins both.
    """
    questions = F.explode(F.array(
        F.struct(F.lit(Q1).alias("question"), F.col("total_compounded_return").alias("headline_metric")),
        F.struct(F.lit(Q2).alias("question"), F.col("maximum_drawdown").alias("headline_metric")),
    ))
    candidates = summary.select(*keys, "hour_of_day", "trading_days", "first_trade_date",
                                "last_trade_date", questions.alias("q")) \
        .select("*", "q.question", "q.headline_metric").drop("q")
    return pick_best(candidates, [*keys, "question"], F.col("headline_metric")) \
        .select(*keys, *ANSWER_COLUMNS)


def best_by_loss_metric(summary: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """The winning hour per series under each loss reading, with its trading span."""
    readings = F.explode(F.array(*[
        F.struct(F.lit(name).alias("loss_metric"), F.col(name).alias("headline_metric"),
                 F.lit(higher).alias("higher_is_better"))
        for name, higher in LOSS_METRICS.items()
    ]))
    candidates = summary.select(*keys, "hour_of_day", "trading_days", "first_trade_date", "last_trade_date",
                                readings.alias("r")) \
        .select("*", "r.loss_metric", "r.headline_metric", "r.higher_is_better").drop("r")
    best = pick_best(candidates, [*keys, "loss_metric"], F.col("headline_metric"), F.col("higher_is_better"))
    return best.select(*keys, "loss_metric", "hour_of_day", "headline_metric", "trading_days",
                       "first_trade_date", "last_trade_date")


def lowest_loss_hour_by_metric(summary: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """The winning hour per series under each of the three loss readings."""
    return best_by_loss_metric(summary, keys).select(*keys, "loss_metric", "hour_of_day", "headline_metric",
                                                     "trading_days")


def rank_hours(summary: DataFrame) -> DataFrame:
    """Every traded hour of each pair, positioned by compounded return."""
    position = positions(summary, ["symbol"], F.col("total_compounded_return")).cast(IntegerType())
    return summary.select(
        "symbol", position.alias("position"), "hour_of_day", "total_compounded_return",
        "maximum_drawdown", "maximum_loss_from_start", "worst_single_day_return", "trading_days",
    )


def hour_profile(summary: DataFrame) -> DataFrame:
    """Return and drawdown by hour for charting, with each pair's two winners marked."""
    best_return = positions(summary, ["symbol"], F.col("total_compounded_return")) == 1
    shallowest = positions(summary, ["symbol"], F.col("maximum_drawdown")) == 1
    return summary.select(
        "symbol", "hour_of_day", "total_compounded_return", "maximum_drawdown",
        best_return.alias("is_best_return"), shallowest.alias("is_shallowest_drawdown"),
    )


def windowed_ranking(trades: DataFrame, start_date: str | Column | None,
                     keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Recompounded figures from ``start_date`` with each hour's position within its series."""
    stats = windowed_statistics(trades, start_date, keys)
    position = positions(stats, keys, F.col("total_compounded_return")).cast(IntegerType())
    return stats.select(*keys, position.alias("position"), "hour_of_day", "total_compounded_return",
                        "maximum_drawdown", "worst_single_day_return", "trading_days",
                        "first_trade_date", "last_trade_date")


def symbol_best_hours(answers: DataFrame) -> DataFrame:
    """Each pair's best and shallowest-drawdown hours, ranked across pairs by best return.

    The ranking across pairs is one window without partitioning; it sees one row per
    pair, a dimension that grows with listings rather than with the feed.
    """
    per_symbol = answers.groupBy("symbol").agg(
        F.max(F.when(F.col("question") == Q1, F.col("hour_of_day"))).alias("best_hour"),
        F.max(F.when(F.col("question") == Q1, F.col("headline_metric"))).alias("best_return"),
        F.max(F.when(F.col("question") == Q2, F.col("hour_of_day"))).alias("shallowest_hour"),
        F.max(F.when(F.col("question") == Q2, F.col("headline_metric"))).alias("shallowest_drawdown"),
    )
    rank = F.row_number().over(Window.orderBy(F.col("best_return").desc_nulls_last(), F.col("symbol")))
    return per_symbol.select("symbol", rank.cast(IntegerType()).alias("symbol_rank"), "best_hour",
                             "best_return", "shallowest_hour", "shallowest_drawdown")


def fee_sensitivity(bars: DataFrame, fees: Sequence[int] = tuple(range(0, 101, 10)),
                    report_decimals: int = 4) -> DataFrame:
    """Best compounding hour per pair under each round-trip fee.

    The fees are expanded as a key of every series, so all fee levels are computed in
    one plan with one shuffle for the windows, not one job per fee.
    """
    expanded = bars.withColumn("fee_basis_points", F.explode(F.array(*[F.lit(f) for f in fees])))
    keys = ("fee_basis_points", "symbol")
    trades = daily_trades(expanded, F.col("fee_basis_points"), report_decimals, keys)
    answers = strategy_answers(strategy_by_hour(trades, report_decimals, keys), keys)
    return answers.filter(F.col("question") == Q1).select(
        "fee_basis_points", "symbol", F.col("hour_of_day").alias("best_hour"),
        F.col("headline_metric").alias("total_compounded_return"), "trading_days")


def month_starts(first: date, last: date) -> list[date]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    months, current = [], date(first.year, first.month, 1)
    while current <= last:
        months.append(current)
        current = date(current.year + current.month // 12, current.month % 12 + 1, 1)
    return months


def start_date_sensitivity(trades: DataFrame, start_dates: Sequence[date]) -> DataFrame:
    """The first-ranked hour per pair when the history starts at each given date.

    Start dates are expanded as a key (with the filter applied before compounding), so
    every start date is ranked in the same plan.
    """
    expanded = trades.withColumn("start_date", F.explode(F.array(*[F.lit(d) for d in start_dates])))
    ranked = windowed_ranking(expanded, F.col("start_date"), ("start_date", "symbol"))
    return ranked.filter(F.col("position") == 1).select(
        "start_date", "symbol", F.col("hour_of_day").alias("best_hour"), "total_compounded_return",
        "maximum_drawdown", "trading_days")


def weekday_hour_strategy(trades: DataFrame, report_decimals: int = 4) -> DataFrame:
    """The summary split by ISO weekday as well: each weekday-hour compounds on its own."""
    iso_weekday = ((F.dayofweek("trade_date") + 5) % 7 + 1).cast(IntegerType())
    keys = ("symbol", "weekday")
    summary = strategy_by_hour(trades.withColumn("weekday", iso_weekday), report_decimals, keys)
    return summary.select("symbol", "weekday", "hour_of_day", "total_compounded_return",
                          "average_daily_return", "maximum_drawdown", "worst_single_day_return",
                          "trading_days")


def volume_profile(bars: DataFrame, summary: DataFrame) -> DataFrame:
    """Traded volume and trade count by pair and hour of day, beside the hour's compounded return.

    Hours that cannot be traded count too; their return is NULL if the hour has no trade at all.
    """
    hours = bars.filter(F.col("trade_date").isNotNull()).groupBy("symbol", "hour_of_day").agg(
        F.sum("volume").cast("decimal(38,8)").alias("volume"), F.sum("trade_count").alias("trade_count"))
    whole = F.sum("volume").over(Window.partitionBy("symbol")).cast("double")
    return hours.withColumn("volume_share", F.try_divide(F.col("volume").cast("double"), whole)) \
        .join(summary.select("symbol", "hour_of_day", "total_compounded_return"), ["symbol", "hour_of_day"], "left") \
        .select("symbol", "hour_of_day", "volume", "trade_count", "volume_share", "total_compounded_return")
