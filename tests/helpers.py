"""Small builders for hand-made input rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

D = Decimal


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def seconds_frame(spark: SparkSession, rows: list[tuple], symbol: str = "BTCUSDT") -> DataFrame:
    """Second bars from (event_at, open, high, low, close, volume, trades) tuples."""
    schema = ("symbol string, event_at timestamp_ntz, open decimal(18,8), high decimal(18,8), "
              "low decimal(18,8), close decimal(18,8), volume decimal(28,8), number_of_trades int")
    data = [(symbol, ts(r[0]) if isinstance(r[0], str) else r[0], *[None if v is None else D(str(v)) for v in r[1:6]],
             r[6]) for r in rows]
    return spark.createDataFrame(data, schema)


def trades_frame(spark: SparkSession, rows: list[tuple], decimals: int = 4, symbol: str = "BTCUSDT") -> DataFrame:
    """Daily trades from (trade_date, hour, growth_factor, daily_return) tuples."""
    schema = (f"key string, symbol string, trade_date date, hour_of_day int, "
              f"growth_factor decimal(18,{decimals}), daily_return decimal(18,{decimals})")
    data = [(f"k{i}", symbol, day(r[0]), r[1], D(str(r[2])), D(str(r[3]))) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def factors_frame(spark: SparkSession, factors: list[str], hour: int = 5, start: str = "2024-01-01",
                  decimals: int = 4) -> DataFrame:
    """Consecutive daily trades with the given growth factors (returns are factor minus 1)."""
    first = day(start)
    rows = [(date.fromordinal(first.toordinal() + i).isoformat(), hour, f, str(D(f) - 1))
            for i, f in enumerate(factors)]
    return trades_frame(spark, rows, decimals)
