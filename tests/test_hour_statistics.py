"""Liquidity and persistence of hours, on made-up bars and trades with values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from barstats.operators import reports


def test_volume_profile(spark):
    bars = spark.createDataFrame(
        [("s", 1, "2024-01-01", 3, 5), ("s", 1, "2024-01-02", None, 1), ("s", 2, "2024-01-01", 1, None), ("s", None, None, 9, 9),
         ("t", 1, "2024-01-01", None, None)],
        "symbol string, hour_of_day int, trade_date string, v int, trade_count int").selectExpr("*", "cast(v as decimal(28, 8)) volume")
    summary = spark.sql("SELECT 's' symbol, 1 hour_of_day, CAST(0.5 AS DECIMAL(18, 4)) total_compounded_return")
    found = {tuple(r) for r in reports.volume_profile(bars, summary).collect()}
    assert found == {("s", 1, Decimal(3), 6, 0.75, Decimal("0.5")), ("s", 2, Decimal(1), None, 0.25, None), ("t", 1, None, None, None, None)}
