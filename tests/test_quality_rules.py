"""Every data-quality rule on a row that breaks it, a row that passes and a row of NULLs, all made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from barstats.operators import quality
from helpers import day, ts

SECOND_SCHEMA = ("key string, symbol string, event_at timestamp_ntz, open decimal(18,8), high decimal(18,8), "
                 "low decimal(18,8), close decimal(18,8), volume decimal(28,8), number_of_trades int")
SECOND = {"key": "k", "symbol": "X", "event_at": ts("2024-01-01 00:00:00"), "open": D(10), "high": D(12), "low": D(9),
          "close": D(11), "volume": D(5), "number_of_trades": 3}

LANDED_SCHEMA = ("symbol string, source_file string, open_time timestamp_ntz, close_time timestamp_ntz, low decimal(38,18), "
                 "high decimal(38,18), volume decimal(38,18), quote_asset_volume decimal(38,18), "
                 "taker_buy_base_asset_volume decimal(38,18), taker_buy_quote_asset_volume decimal(38,18), source_scale int")
LANDED = {"symbol": "X", "source_file": "f", "open_time": ts("2024-01-01 00:00:00"), "close_time": ts("2024-01-01 00:00:01"),
          "low": D(9), "high": D(12), "volume": D(2), "quote_asset_volume": D(20), "taker_buy_base_asset_volume": D(1),
          "taker_buy_quote_asset_volume": D(10), "source_scale": 8}

HOURLY_SCHEMA = ("key string, symbol string, trade_date date, hour_of_day int, hour_start_at timestamp_ntz, "
                 "bar_open decimal(18,8), bar_high decimal(18,8), bar_low decimal(18,8), bar_close decimal(18,8), "
                 "volume decimal(38,8), first_observed_second_at timestamp_ntz, last_observed_second_at timestamp_ntz, "
                 "observed_seconds int, trade_count long, has_open_boundary boolean, has_close_boundary boolean")
HOURLY = {"key": "k", "symbol": "X", "trade_date": day("2024-01-01"), "hour_of_day": 4, "hour_start_at": ts("2024-01-01 04:00:00"),
          "bar_open": D(1), "bar_high": D(1), "bar_low": D(1), "bar_close": D(1), "volume": D(0),
          "first_observed_second_at": ts("2024-01-01 04:00:00"), "last_observed_second_at": ts("2024-01-01 04:00:00"),
          "observed_seconds": 1, "trade_count": 0, "has_open_boundary": True, "has_close_boundary": False}

SUMMARY_SCHEMA = ("symbol string, hour_of_day int, total_compounded_return decimal(18,4), average_daily_return decimal(18,4), "
                  "daily_return_standard_deviation decimal(18,4), maximum_drawdown decimal(18,4), "
                  "maximum_loss_from_start decimal(18,4), worst_single_day_return decimal(18,4), trading_days int, "
                  "first_trade_date date, last_trade_date date")
SUMMARY = {"symbol": "X", "hour_of_day": 23, "total_compounded_return": D(0), "average_daily_return": D(0),
           "daily_return_standard_deviation": D(0), "maximum_drawdown": D(0), "maximum_loss_from_start": D(0),
           "worst_single_day_return": D(0), "trading_days": 1, "first_trade_date": day("2024-01-01"),
           "last_trade_date": day("2024-01-01")}


def frame(spark, schema: str, good: dict, *changes: dict):
    """One row per change of the good row."""
    return spark.createDataFrame([tuple((good | change).values()) for change in changes], schema)


def found(df, column: str) -> list[str]:
    return sorted(row[column] for row in df.collect())


@pytest.mark.parametrize("change,broken", [
    ({}, []),
    ({"open": D(0)}, ["low_not_above_open_close", "open_positive"]),
    ({"close": D(-1)}, ["close_positive", "low_not_above_open_close"]),
    ({"low": D(0)}, ["low_positive"]),
    ({"high": D(0)}, ["high_not_below_low", "high_not_below_open_close", "high_positive"]),
    ({"high": D("10.5")}, ["high_not_below_open_close"]),
    ({"volume": D(-1)}, ["volume_non_negative"]),
    ({"volume": D(0), "open": D(9), "close": D(12)}, []),
    (dict.fromkeys(("open", "high", "low", "close", "volume")), []),
])
def test_second_bar_values(spark, change, broken):
    seconds = frame(spark, SECOND_SCHEMA, SECOND, change)
    values, order = quality.second_bar_value_violations(seconds), quality.ohlc_violations(seconds)
    assert sorted(found(values, "rule") + found(order, "rule")) == broken


def test_second_bar_nulls_and_trade_counts(spark):
    everything = frame(spark, SECOND_SCHEMA, SECOND, {}, dict.fromkeys(SECOND))
    assert found(quality.second_bar_null_violations(everything), "column_name") == sorted(SECOND)
    counts = frame(spark, SECOND_SCHEMA, SECOND, *({"number_of_trades": n} for n in (-1, 0, 100_000, 100_001, None)))
    assert found(quality.trade_count_range_warnings(counts), "number_of_trades") == [-1, 100_001]


@pytest.mark.parametrize("change,flag", [
    ({}, None),
    ({"taker_buy_base_asset_volume": D(3)}, "taker_base_over_volume"),
    ({"taker_buy_quote_asset_volume": D(21)}, "taker_quote_over_quote"),
    ({"close_time": ts("2024-01-01 00:00:00")}, "close_not_after_open"),
    ({"quote_asset_volume": D(40)}, "ratio_outside_range"),
    ({"quote_asset_volume": D(17)}, "ratio_outside_range"),
    ({"quote_asset_volume": D("24.00001")}, None),
    # finer than ten decimals: the ratio is 10, within the price range
    ({"volume": D("0.00000000015"), "quote_asset_volume": D("0.0000000015"), "taker_buy_base_asset_volume": D(0),
      "taker_buy_quote_asset_volume": D(0), "low": D(10), "high": D(10)}, None),
    ({"quote_asset_volume": D(40), "low": None}, None),
    ({"quote_asset_volume": D(17), "high": None}, None),
    ({"volume": D(0), "taker_buy_base_asset_volume": D(0)}, None),
    (dict.fromkeys(LANDED), None),
])
def test_source_trust(spark, change, flag):
    rows = quality.source_trust_warnings(frame(spark, LANDED_SCHEMA, LANDED, change)).collect()
    raised = [name for row in rows for name, value in row.asDict().items() if value is True]
    assert raised == ([flag] if flag else [])


def test_precision(spark):
    landed = frame(spark, LANDED_SCHEMA, LANDED, {}, {"source_scale": 9}, {"source_scale": None})
    assert found(quality.precision_violations(landed), "source_scale") == [9]


def test_hourly_fact_rules(spark):
    names = [f"not_null:{name}" for name in HOURLY]
    prices = ("bar_open", "bar_high", "bar_low", "bar_close")
    assert found(quality.hourly_fact_rule_violations(frame(spark, HOURLY_SCHEMA, HOURLY, {}, dict.fromkeys(HOURLY))), "rule") == sorted(names)
    broken = frame(spark, HOURLY_SCHEMA, HOURLY, {"hour_of_day": 24}, {"hour_of_day": -1}, *({name: D(0)} for name in prices))
    assert found(quality.hourly_fact_rule_violations(broken), "rule") == sorted(
        ["hour_in_range"] * 2 + [f"{name}_positive" for name in prices])


def test_strategy_summary_rules(spark):
    names = [f"not_null:{name}" for name in SUMMARY]
    assert found(quality.strategy_summary_rule_violations(frame(spark, SUMMARY_SCHEMA, SUMMARY, {}, dict.fromkeys(SUMMARY))), "rule") == sorted(names)
    broken = frame(spark, SUMMARY_SCHEMA, SUMMARY, {"hour_of_day": 24}, {"maximum_drawdown": D("0.1")},
                   {"maximum_loss_from_start": D("-0.1")}, {"trading_days": 0})
    assert found(quality.strategy_summary_rule_violations(broken), "rule") == [
        "drawdown_not_positive", "hour_in_range", "loss_not_negative", "trading_days_positive"]


def test_repeated_keys_and_report_status(spark):
    seconds = frame(spark, SECOND_SCHEMA, SECOND, {"key": "a"}, {"key": "a"}, {"key": "b"}, {"key": None}, {"key": None})
    report = quality.key_uniqueness_report({"second_bars": seconds, "again": seconds.filter("key = 'b'")})
    assert [tuple(row) for row in report.collect()] == [("second_bars", "a", 2)]
    rules = [quality.trade_count_rule(), *quality.not_null_rules(["key", "symbol"])]
    counted = quality.with_status(quality.rule_counts(seconds.withColumn("number_of_trades", -seconds.number_of_trades),
                                                      "second_bars", rules)
                                  .unionByName(quality.uniqueness_count(seconds, "second_bars")))
    assert {row.rule: (row.severity, row.failures, row.status) for row in counted.collect()} == {
        "trade_count_range": ("warn", 5, "warn"), "not_null:key": ("error", 2, "fail"),
        "not_null:symbol": ("error", 0, "pass"), "unique:key": ("error", 1, "fail")}
