"""The four feed tables, read with declared schemas (never inferred).

A feed folder holds one Parquet table per name: ``kline_rows`` (every delivered CSV data
line, all twelve fields still text), ``feed_files`` (one row per delivered file, with its
header line), ``trading_pairs`` and ``strategy_scenarios``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KLINE_TEXT_FIELDS = (
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume", "ignore",
)

KLINE_ROWS = StructType(
    [StructField("symbol", StringType()), StructField("source_file", StringType())]
    + [StructField(name, StringType()) for name in KLINE_TEXT_FIELDS]
    + [StructField("received_at", TimestampNTZType())]
)

FEED_FILES = StructType([
    StructField("file_name", StringType()),
    StructField("symbol", StringType()),
    StructField("period_start", TimestampNTZType()),
    StructField("period_end", TimestampNTZType()),
    StructField("header_line", StringType()),
    StructField("received_at", TimestampNTZType()),
])

TRADING_PAIRS = StructType([
    StructField("symbol", StringType()),
    StructField("base_asset", StringType()),
    StructField("quote_asset", StringType()),
    StructField("status", StringType()),
    StructField("price_decimals", IntegerType()),
    StructField("qty_decimals", IntegerType()),
    StructField("listed_on", DateType()),
    StructField("delisted_on", DateType()),
])

STRATEGY_SCENARIOS = StructType([
    StructField("scenario_id", LongType()),
    StructField("label", StringType()),
    StructField("fee_basis_points", IntegerType()),
    StructField("report_decimals", IntegerType()),
    StructField("start_date", DateType()),
    StructField("loss_metric", StringType()),
    StructField("symbol", StringType()),
])

SCHEMAS = {
    "kline_rows": KLINE_ROWS,
    "feed_files": FEED_FILES,
    "trading_pairs": TRADING_PAIRS,
    "strategy_scenarios": STRATEGY_SCENARIOS,
}


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one feed table ``<feed_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def kline_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_table(spark, feed_dir, "kline_rows")


def feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_table(spark, feed_dir, "feed_files")


def trading_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_table(spark, feed_dir, "trading_pairs")


def strategy_scenarios(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_table(spark, feed_dir, "strategy_scenarios")
