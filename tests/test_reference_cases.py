"""The six worked cases of the original strategy project, compared as exact decimals."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from barstats.operators import bars, reports, strategy
from helpers import day, seconds_frame, trades_frame, ts


def test_resample_out_of_order_seconds(spark):
    seconds = seconds_frame(spark, [
        ("2021-05-01 10:00:03", 240, 255, 235, 250, 4, 2),
        ("2021-05-01 10:00:00", 100, 150, 90, 120, 1, 3),
        ("2021-05-01 10:00:01", 120, 300, 80, 130, 2, 5),
        ("2021-05-01 10:00:02", 130, 200, 110, 240, 3, 1),
    ], symbol="")
    (bar,) = bars.hourly_bars(seconds).collect()
    assert bar.hour_of_day == 10 and bar.trade_date == day("2021-05-01")
    assert (bar.bar_open, bar.bar_high, bar.bar_low, bar.bar_close) == (D(100), D(300), D(80), D(250))
    assert bar.volume == D(10) and bar.trade_count == 11 and bar.observed_seconds == 4
    assert bar.hour_start_at == ts("2021-05-01 10:00:00")
    assert bar.first_observed_second_at == ts("2021-05-01 10:00:00")
    assert bar.last_observed_second_at == ts("2021-05-01 10:00:03")
    assert bar.has_open_boundary is True and bar.has_close_boundary is False


def test_hour_key_matches_the_published_key(spark):
    (row,) = spark.range(1).select(
        F.md5(F.concat_ws("-", F.lit("2021-05-01"), F.lit("10"))).alias("k")).collect()
    assert row.k == "e8e6d012c123ab9dbe1463ba2bc66db5"


def _bars(spark, rows):
    schema = ("key string, symbol string, trade_date date, hour_of_day int, bar_open decimal(18,8), "
              "bar_close decimal(18,8), has_open_boundary boolean, has_close_boundary boolean")
    return spark.createDataFrame([(r[0], "X", day(r[1]), r[2], D(r[3]), D(r[4]), r[5], r[6]) for r in rows], schema)


def test_fee_is_charged_once_per_round_trip(spark):
    trades = strategy.daily_trades(_bars(spark, [("bar-0601-09", "2021-06-01", 9, "100", "110", True, True)]),
                                   fee_basis_points=100).collect()
    assert [(t.growth_factor, t.daily_return) for t in trades] == [(D("1.0890"), D("0.0890"))]
    assert (trades[0].entry_price, trades[0].exit_price) == (D(100), D(110))


def test_missing_boundary_bar_is_not_traded(spark):
    trades = strategy.daily_trades(_bars(spark, [
        ("bar-0701-00", "2021-07-01", 0, "180", "200", True, True),
        ("bar-0701-02", "2021-07-01", 2, "999", "220", False, True),
    ])).collect()
    assert [(t.key, t.growth_factor, t.daily_return) for t in trades] == [("bar-0701-00", D("1.1111"), D("0.1111"))]


def test_compounding(spark):
    trades = trades_frame(spark, [("2021-08-01", 12, "1.10", "0.10"), ("2021-08-02", 12, "0.50", "-0.50"),
                                  ("2021-08-03", 12, "2.00", "1.00")])
    curve = strategy.equity_curve(trades).orderBy("trade_date").collect()
    assert [(r.cumulative_growth_factor, r.cumulative_return) for r in curve] == [
        (D("1.1000"), D("0.1000")), (D("0.5500"), D("-0.4500")), (D("1.1000"), D("0.1000"))]


def _curve(spark, rows):
    schema = ("trade_date date, hour_of_day int, growth_factor decimal(18,4), daily_return decimal(18,4), "
              "cumulative_growth_factor decimal(18,4), cumulative_return decimal(18,4), symbol string")
    return spark.createDataFrame([(day(r[0]), r[1], *[D(v) for v in r[2:]], "X") for r in rows], schema)


def test_final_value_is_the_last_day_not_the_peak(spark):
    curve = _curve(spark, [("2022-01-01", 7, "1.20", "0.20", "1.20", "0.20"),
                           ("2022-01-02", 7, "1.25", "0.25", "1.50", "0.50"),
                           ("2022-01-03", 7, "0.80", "-0.20", "1.20", "0.20")])
    (row,) = strategy.summarize_series(strategy.equity_drawdown_curve(curve)).collect()
    assert row.total_compounded_return == D("0.2000") and row.trading_days == 3
    assert (row.first_trade_date, row.last_trade_date) == (day("2022-01-01"), day("2022-01-03"))


def test_drawdown_after_partial_recovery(spark):
    curve = _curve(spark, [("2022-02-01", 3, "1.20", "0.20", "1.20", "0.20"),
                           ("2022-02-02", 3, "0.8333", "-0.1667", "1.00", "0.00"),
                           ("2022-02-03", 3, "1.10", "0.10", "1.10", "0.10"),
                           ("2022-02-04", 3, "0.5455", "-0.50", "0.60", "-0.40")])
    (row,) = strategy.summarize_series(strategy.equity_drawdown_curve(curve)).collect()
    assert row.maximum_drawdown == D("-0.5000")
    assert row.maximum_loss_from_start == D("0.4000")
    assert row.worst_single_day_return == D("-0.5000")
    assert row.trading_days == 4


def test_answers_pick_each_question_once(spark):
    trades = trades_frame(spark, [("2022-01-01", 1, "1.10", "0.10"), ("2022-01-01", 2, "1.05", "0.05"),
                                  ("2022-01-02", 1, "0.80", "-0.20"), ("2022-01-02", 2, "1.01", "0.01")])
    answers = reports.strategy_answers(strategy.strategy_by_hour(trades)).collect()
    assert {(a.question, a.hour_of_day) for a in answers} == {(reports.Q1, 2), (reports.Q2, 2)}
