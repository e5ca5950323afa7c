"""One job per published query.

Every job takes ``(spark, feed_dir)``: the session and a folder holding the feed tables
(``kline_rows``, ``feed_files``, ``trading_pairs``, ``strategy_scenarios``).  Jobs return a
DataFrame with the query's columns in order; jobs whose query publishes a table or view
write it first and return the stored rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.operators import bars as bar_ops
from barstats.operators import backtests, currencies, gaps, open_positions, quality, reports, stats
from barstats.plans.build import (
    FEED_PERIOD_END,
    FEED_PERIOD_START,
    INTERMEDIATE_LAYER,
    MARTS_LAYER,
    FeedBuild,
)
from barstats.sources import landing, manifest, tables

SECOND_BARS_VIEW = "second_bars"
HOURLY_FACT_VIEW = "hourly_fact"
HOURLY_TABLE = "hourly_bars"
SUMMARY_TABLE = "strategy_by_hour"

DEFAULT_WINDOW_START = "2021-01-01"


# bars -----------------------------------------------------------------------------------

def second_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleaned second bars, exposed as the ``second_bars`` view."""
    return tables.publish_view(FeedBuild(spark, feed_dir).seconds, SECOND_BARS_VIEW)


def conflicting_second_prints(spark: SparkSession, feed_dir: str) -> DataFrame:
    return bar_ops.conflicting_second_prints(FeedBuild(spark, feed_dir).seconds)


def publish_hourly_bars(build: FeedBuild, layer: str = INTERMEDIATE_LAYER) -> DataFrame:
    """Write the hourly table (replacing it) and expose it as the hourly fact view."""
    stored = tables.publish_table(build.bars, layer, HOURLY_TABLE)
    return tables.publish_view(stored, HOURLY_FACT_VIEW)


def hourly_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    return publish_hourly_bars(FeedBuild(spark, feed_dir))


def untradeable_hours_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return bar_ops.untradeable_hours(FeedBuild(spark, feed_dir).bars)


def hour_coverage_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    return bar_ops.hour_coverage_profile(FeedBuild(spark, feed_dir).bars)


def multi_width_bars(spark: SparkSession, feed_dir: str, width: str = "1m") -> DataFrame:
    return bar_ops.multi_width_bars(FeedBuild(spark, feed_dir).seconds, width)


def missing_hours_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir)
    return bar_ops.missing_hours(build.pairs, build.bars, FEED_PERIOD_START, FEED_PERIOD_END)


# strategy -------------------------------------------------------------------------------

def daily_trades(spark: SparkSession, feed_dir: str, fee_basis_points: int = 0,
                 report_decimals: int = 4) -> DataFrame:
    return FeedBuild(spark, feed_dir, fee_basis_points, report_decimals).trades


def equity_curve(spark: SparkSession, feed_dir: str, fee_basis_points: int = 0,
                 report_decimals: int = 4) -> DataFrame:
    curve = FeedBuild(spark, feed_dir, fee_basis_points, report_decimals).curve
    return curve.select("key", "symbol", "trade_date", "hour_of_day", "growth_factor", "daily_return",
                        "cumulative_growth_factor", "cumulative_return")


def equity_drawdown_curve(spark: SparkSession, feed_dir: str, fee_basis_points: int = 0,
                          report_decimals: int = 4) -> DataFrame:
    drawdowns = FeedBuild(spark, feed_dir, fee_basis_points, report_decimals).drawdowns
    return drawdowns.select("symbol", "trade_date", "hour_of_day", "cumulative_growth_factor",
                            "running_peak", "drawdown")


def publish_summary(build: FeedBuild, layer: str = MARTS_LAYER) -> DataFrame:
    return tables.publish_table(build.summary, layer, SUMMARY_TABLE)


def strategy_by_hour(spark: SparkSession, feed_dir: str, fee_basis_points: int = 0,
                     report_decimals: int = 4) -> DataFrame:
    """The per-hour summary, written as the strategy summary table."""
    return publish_summary(FeedBuild(spark, feed_dir, fee_basis_points, report_decimals))


def strategy_answers(spark: SparkSession, feed_dir: str, fee_basis_points: int = 0,
                     report_decimals: int = 4) -> DataFrame:
    build = FeedBuild(spark, feed_dir, fee_basis_points, report_decimals).with_stored_bars()
    return reports.strategy_answers(build.summary)


def windowed_ranking(spark: SparkSession, feed_dir: str, start_date: str = DEFAULT_WINDOW_START,
                     fee_basis_points: int = 0, report_decimals: int = 4) -> DataFrame:
    trades = FeedBuild(spark, feed_dir, fee_basis_points, report_decimals).trades
    return reports.windowed_ranking(trades, start_date)


def fee_sensitivity(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.fee_sensitivity(FeedBuild(spark, feed_dir).bars)


def start_date_sensitivity(spark: SparkSession, feed_dir: str) -> DataFrame:
    starts = reports.month_starts(date(2023, 7, 1), date(2024, 6, 1))
    return reports.start_date_sensitivity(FeedBuild(spark, feed_dir).trades, starts)


def rank_hours(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.rank_hours(FeedBuild(spark, feed_dir).summary)


def hour_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.hour_profile(FeedBuild(spark, feed_dir).summary)


def lowest_loss_hour_by_metric(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.lowest_loss_hour_by_metric(FeedBuild(spark, feed_dir).summary)


def weekday_hour_strategy(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.weekday_hour_strategy(FeedBuild(spark, feed_dir).trades)


def symbol_best_hours(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.symbol_best_hours(reports.strategy_answers(FeedBuild(spark, feed_dir).summary))


def volume_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir).with_stored_bars()
    return reports.volume_profile(build.bars, build.summary)


def gapless_hourly_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    return gaps.gapless_hourly_bars(FeedBuild(spark, feed_dir).bars)


def feed_outages(spark: SparkSession, feed_dir: str, min_minutes: int = 15) -> DataFrame:
    # the seconds are read along three branches, so they are stored rather than landed three times
    return gaps.feed_outages(tables.cut_lineage(FeedBuild(spark, feed_dir).seconds.select("symbol", "event_at")), min_minutes)


# backtests ------------------------------------------------------------------------------

def open_position_drawdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_positions.open_position_drawdown(FeedBuild(spark, feed_dir).seconds)


def stop_loss_backtest(spark: SparkSession, feed_dir: str,
                       limits: tuple[int, ...] = open_positions.LOSS_LIMITS) -> DataFrame:
    return open_positions.stop_loss_backtest(FeedBuild(spark, feed_dir).seconds, limits)


def walk_forward_backtest(spark: SparkSession, feed_dir: str) -> DataFrame:
    return backtests.walk_forward_backtest(FeedBuild(spark, feed_dir).with_stored_bars().trades)


def portfolio_backtest(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir).with_stored_bars()
    return backtests.portfolio_backtest(build.trades, backtests.walk_forward_backtest(build.trades), build.pairs)


def holding_window_search(spark: SparkSession, feed_dir: str, fee_basis_points: int = 0,
                          report_decimals: int = 4) -> DataFrame:
    return backtests.holding_window_search(FeedBuild(spark, feed_dir).bars, fee_basis_points, report_decimals)


def buy_and_hold_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir).with_stored_bars()
    return backtests.buy_and_hold_comparison(build.bars, build.trades)


def common_currency_ranking(spark: SparkSession, feed_dir: str, currency: str = "USDQ") -> DataFrame:
    """Also writes the pairs that no rate is known for as a table."""
    build = FeedBuild(spark, feed_dir).with_stored_bars(store_seconds=True)
    tables.publish_table(currencies.symbols_without_rate(build.pairs, currency), MARTS_LAYER, "symbols_without_rate")
    return currencies.common_currency_ranking(build.trades, build.seconds, build.pairs, currency)


# statistics -----------------------------------------------------------------------------

def daily_return_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stats.daily_return_quantiles(FeedBuild(spark, feed_dir).trades)


def hourly_return_autocorrelation(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stats.hourly_return_autocorrelation(FeedBuild(spark, feed_dir).trades)


def risk_adjusted_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stats.risk_adjusted_ranking(FeedBuild(spark, feed_dir).trades)


def deflated_sharpe_ratio(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stats.deflated_sharpe_ratio(FeedBuild(spark, feed_dir).with_stored_bars().trades)


def bootstrap_hour_stability(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stats.bootstrap_hour_stability(FeedBuild(spark, feed_dir).with_stored_bars().trades)


# landing and files ----------------------------------------------------------------------

def check_file_headers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return landing.check_file_headers(FeedBuild(spark, feed_dir).files)


def check_open_time_format(spark: SparkSession, feed_dir: str) -> DataFrame:
    return landing.check_open_time_format(FeedBuild(spark, feed_dir).lines)


def rejected_line_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return landing.rejected_line_summary(FeedBuild(spark, feed_dir).rejected)


def file_manifest_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir)
    return manifest.file_manifest_reconciliation(build.lines, build.files)


def late_file_report(spark: SparkSession, feed_dir: str, max_delay_hours: int = 24) -> DataFrame:
    return manifest.late_file_report(FeedBuild(spark, feed_dir).files, max_delay_hours)


def missing_files_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir)
    return manifest.missing_files_report(build.files, build.pairs, FEED_PERIOD_START, FEED_PERIOD_END)


def listing_window_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir)
    return manifest.listing_window_violations(build.landed, build.pairs)


def dedup_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per pair: lines landed, prints kept, lines collapsed, conflicting seconds, untimed prints."""
    build = FeedBuild(spark, feed_dir)
    landed = build.landed.groupBy("symbol").agg(F.count(F.lit(1)).alias("landed_rows"))
    # Two counts read the second bars; store them once rather than landing the text twice.
    seconds = tables.cut_lineage(build.seconds)
    kept = seconds.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("second_bar_rows"),
        F.count_if(F.col("event_at").isNull()).alias("null_time_rows"))
    conflicts = bar_ops.conflicting_second_prints(seconds).groupBy("symbol") \
        .agg(F.count(F.lit(1)).alias("conflicting_seconds"))
    joined = landed.join(kept, "symbol", "left").join(conflicts, "symbol", "left")
    zero = F.lit(0).cast("bigint")
    second_rows = F.coalesce(F.col("second_bar_rows"), zero)
    return joined.select(
        "symbol", "landed_rows", second_rows.alias("second_bar_rows"),
        F.greatest(F.col("landed_rows") - second_rows, zero).alias("collapsed_rows"),
        F.coalesce(F.col("conflicting_seconds"), zero).alias("conflicting_seconds"),
        F.coalesce(F.col("null_time_rows"), zero).alias("null_time_rows"))


# data quality ---------------------------------------------------------------------------

def second_bar_null_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.second_bar_null_violations(FeedBuild(spark, feed_dir).seconds)


def second_bar_value_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.second_bar_value_violations(FeedBuild(spark, feed_dir).seconds)


def trade_count_range_warnings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.trade_count_range_warnings(FeedBuild(spark, feed_dir).seconds)


def ohlc_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.ohlc_violations(FeedBuild(spark, feed_dir).seconds)


def source_trust_warnings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.source_trust_warnings(FeedBuild(spark, feed_dir).landed)


def precision_violations(spark: SparkSession, feed_dir: str, max_scale: int = 8) -> DataFrame:
    return quality.precision_violations(FeedBuild(spark, feed_dir).landed, max_scale)


def _keyed_relations(build: FeedBuild) -> dict[str, DataFrame]:
    return {
        "second_bars": build.seconds,
        "hourly_bars": build.bars,
        "hourly_fact": build.bars,
        "daily_trades": build.trades,
        "equity_curve": build.curve,
        "strategy_by_hour": quality.summary_key(build.summary),
    }


def key_uniqueness_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.key_uniqueness_report(_keyed_relations(FeedBuild(spark, feed_dir).with_stored_bars(True)))


def hourly_fact_rule_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.hourly_fact_rule_violations(FeedBuild(spark, feed_dir).bars)


def strategy_summary_rule_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.strategy_summary_rule_violations(FeedBuild(spark, feed_dir).summary)


def build_quality_report(build: FeedBuild) -> DataFrame:
    return quality.quality_report(build.landed, build.seconds, build.bars, build.trades, build.curve,
                                  build.summary)


def quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return build_quality_report(FeedBuild(spark, feed_dir).with_stored_bars(True))
