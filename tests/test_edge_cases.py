"""Rounding, compounding, drawdown, ties and boundary edge cases of the strategy."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barstats.operators import bars, reports, strategy
from helpers import factors_frame, seconds_frame, trades_frame


def _bar_rows(spark, opens_closes, flags=(True, True)):
    schema = ("key string, symbol string, trade_date date, hour_of_day int, bar_open decimal(18,8), "
              "bar_close decimal(18,8), has_open_boundary boolean, has_close_boundary boolean")
    from helpers import day
    rows = [(f"k{i}", "X", day(f"2024-01-{i + 1:02d}"), 4, D(o), D(c), *flags) for i, (o, c) in enumerate(opens_closes)]
    return spark.createDataFrame(rows, schema)


def test_exact_tie_rounds_half_away_from_zero(spark):
    (t,) = strategy.daily_trades(_bar_rows(spark, [("200", "200.01")])).collect()
    assert t.growth_factor == D("1.0001")


def test_tiny_gain_rounds_to_flat(spark):
    trades = strategy.daily_trades(_bar_rows(spark, [("100", "100.004")] * 3))
    summary = strategy.strategy_by_hour(trades).collect()
    assert summary[0].total_compounded_return == D("0.0000")


def test_equity_is_rounded_from_the_exact_product(spark):
    curve = strategy.equity_curve(factors_frame(spark, ["1.05", "1.035"])).orderBy("trade_date").collect()
    assert curve[-1].cumulative_growth_factor == D("1.0868")


def test_summary_and_windowed_report_round_differently(spark):
    trades = factors_frame(spark, ["1.0101", "1.0047", "0.9952"])
    (summary,) = strategy.strategy_by_hour(trades).collect()
    (windowed,) = reports.windowed_ranking(trades, None).collect()
    assert summary.maximum_drawdown == D("-0.0047")
    assert windowed.maximum_drawdown == D("-0.0048")
    trades = factors_frame(spark, ["0.95", "1.001"])
    assert strategy.strategy_by_hour(trades).first().total_compounded_return == D("-0.0490")
    assert reports.windowed_ranking(trades, None).first().total_compounded_return == D("-0.0491")


def test_peak_starts_at_first_day_equity(spark):
    (row,) = strategy.strategy_by_hour(factors_frame(spark, ["0.90", "1.05"])).collect()
    assert row.maximum_drawdown == D("0.0000")
    assert row.maximum_loss_from_start == D("0.1000")


def test_mean_deviation_worst_day_and_loss(spark):
    (row,) = strategy.strategy_by_hour(factors_frame(spark, ["1.01", "1.03"])).collect()
    assert row.worst_single_day_return == D("0.0100")
    assert row.maximum_loss_from_start == D("0.0000")
    assert row.average_daily_return == D("0.0200")
    assert row.daily_return_standard_deviation == D("0.0141")


def test_start_date_restarts_equity(spark):
    trades = trades_frame(spark, [("2021-08-01", 12, "1.10", "0.10"), ("2021-08-02", 12, "0.50", "-0.50"),
                                  ("2021-08-03", 12, "2.00", "1.00")])
    (row,) = reports.windowed_ranking(trades, "2021-08-02").collect()
    assert row.total_compounded_return == D("0.0000")
    assert row.maximum_drawdown == D("0.0000")
    assert row.trading_days == 2


@pytest.mark.parametrize("opens_closes,fee", [([("100", "0")], 0), ([("100", "100")], 10000)])
def test_non_positive_factor_fails_the_job(spark, opens_closes, fee):
    trades = strategy.daily_trades(_bar_rows(spark, opens_closes), fee_basis_points=fee)
    with pytest.raises(PySparkException):
        strategy.equity_curve(trades).collect()


def test_zero_open_or_missing_close_flag_is_kept_but_not_traded(spark):
    assert strategy.daily_trades(_bar_rows(spark, [("0", "10")])).count() == 0
    assert strategy.daily_trades(_bar_rows(spark, [("10", "11")], flags=(True, False))).count() == 0
    assert strategy.daily_trades(_bar_rows(spark, [("10", "11")], flags=(True, None))).count() == 0


def test_one_trading_day_has_no_deviation(spark):
    (row,) = strategy.strategy_by_hour(factors_frame(spark, ["1.02"])).collect()
    assert row.daily_return_standard_deviation is None


def test_boundary_flags_compare_exact_seconds(spark):
    rows = [("2024-03-01 07:00:00", 1, 1, 1, 1, 1, 1), ("2024-03-01 07:59:59", 1, 1, 1, 2, 1, 1)]
    (bar,) = bars.hourly_bars(seconds_frame(spark, rows)).collect()
    assert bar.has_open_boundary and bar.has_close_boundary
    from datetime import datetime
    late = rows + [(datetime(2024, 3, 1, 7, 59, 59, 500000), 1, 1, 1, 3, 1, 1)]
    (bar,) = bars.hourly_bars(seconds_frame(spark, late)).collect()
    assert bar.has_open_boundary and not bar.has_close_boundary
    assert bar.bar_close == D(3)


def test_equal_metrics_go_to_the_lower_hour(spark):
    trades = trades_frame(spark, [("2024-01-01", 9, "1.10", "0.10"), ("2024-01-01", 3, "1.10", "0.10")])
    answers = reports.strategy_answers(strategy.strategy_by_hour(trades)).collect()
    assert {a.hour_of_day for a in answers} == {3}


def test_hour_is_wall_clock_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (bar,) = bars.hourly_bars(seconds_frame(spark, [("2021-03-14 02:30:00", 1, 1, 1, 1, 1, 1)])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert bar.hour_of_day == 2
    assert str(bar.hour_start_at) == "2021-03-14 02:00:00"


def test_no_tradeable_hour_gives_empty_summary_and_answers(spark):
    trades = strategy.daily_trades(_bar_rows(spark, [("10", "11")], flags=(False, False)))
    summary = strategy.strategy_by_hour(trades)
    assert summary.count() == 0
    assert reports.strategy_answers(summary).count() == 0


def test_null_metric_never_wins_over_a_value(spark):
    schema = "symbol string, hour_of_day int, total_compounded_return decimal(18,4), maximum_drawdown decimal(18,4)"
    summary = spark.createDataFrame([("X", 0, None, None), ("X", 5, D("-0.5"), D("-0.2"))], schema)
    profile = {r.hour_of_day: r for r in reports.hour_profile(summary).collect()}
    assert profile[5].is_best_return and profile[5].is_shallowest_drawdown
    assert not profile[0].is_best_return


def test_loss_from_start_prefers_the_lowest_depth(spark):
    schema = ("symbol string, hour_of_day int, maximum_drawdown decimal(18,4), worst_single_day_return decimal(18,4), "
              "maximum_loss_from_start decimal(18,4), trading_days int, first_trade_date date, last_trade_date date")
    summary = spark.createDataFrame([("X", 1, D("-0.3"), D("-0.1"), D("0.2"), 3, None, None),
                                     ("X", 2, D("-0.1"), D("-0.2"), D("0.4"), 3, None, None)], schema)
    won = {r.loss_metric: r.hour_of_day for r in reports.lowest_loss_hour_by_metric(summary).collect()}
    assert won == {"maximum_drawdown": 2, "worst_single_day_return": 1, "maximum_loss_from_start": 1}


def test_higher_fee_never_raises_a_return(spark):
    bars_df = _bar_rows(spark, [("100", "103"), ("100", "98"), ("100", "101")])
    returns = []
    for fee in (0, 10, 50):
        (row,) = strategy.strategy_by_hour(strategy.daily_trades(bars_df, fee)).collect()
        returns.append(row.total_compounded_return)
    assert returns == sorted(returns, reverse=True)


def test_factor_column_and_fixed_fee_agree(spark):
    bars_df = _bar_rows(spark, [("123.45678901", "124.98765432")]).withColumn("fee", F.lit(25))
    fixed = strategy.daily_trades(bars_df, 25, 6).first().growth_factor
    per_row = strategy.daily_trades(bars_df, F.col("fee"), F.lit(6)).first().growth_factor
    assert per_row == fixed
