"""Landing the delivered kline lines as typed columns.

Every data line of a delivered file lands as one row when it parses, or goes to a
quarantine with the first reason it fails.  Landing is a single projection over the
lines plus one join with the file manifest (for each file's header), so it scans the
feed once per output and never shuffles the lines unless the manifest is too large to
broadcast (Spark checks its size against ``spark.sql.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstats.functions.decimals import all_short_decimals, decimal_text_problem, decimal_value, integer_text_problem, most_places
from barstats.functions.times import DATETIME_PREFIX, first_of_month, time_text_problem
from barstats.sources import tables

# The header line every delivered kline file must start with, exactly as written.
EXPECTED_HEADER = (
    "Open Time,Open,High,Low,Close,Volume,Close Time,Quote Asset Volume,Number of Trades,"
    "Taker Buy Base Asset Volume,Taker Buy Quote Asset Volume,Ignore"
)

DECIMAL_FIELDS = (
    "open", "high", "low", "close", "volume", "quote_asset_volume",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore",
)
SCALE_FIELDS = ("open", "high", "low", "close", "volume")

LANDED_COLUMNS = (
    "symbol", "source_file", "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume", "ignore", "source_scale", "received_at", "month",
)

REJECT_REASONS = ("bad_header", "bad_open_time", "bad_close_time", "bad_decimal", "bad_trade_count")


def header_ok(header_line: Column) -> Column:
    """True only for the exact expected header; NULL headers are not ok."""
    return F.coalesce(header_line == F.lit(EXPECTED_HEADER), F.lit(False))


def check_file_headers(files: DataFrame) -> DataFrame:
    """One row per delivered file: its header verbatim and whether it is exactly the expected one."""
    return files.select("file_name", F.col("header_line").alias("found"),
                        header_ok(F.col("header_line")).alias("ok"))


def check_open_time_format(lines: DataFrame) -> DataFrame:
    """Lines whose open time is NULL or does not start with ``YYYY-MM-DD HH:MM:SS``."""
    text = F.col("open_time")
    return lines.filter(text.isNull() | ~text.rlike(DATETIME_PREFIX)) \
        .select("symbol", "source_file", "open_time")


def with_file_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``header_ok`` of each line's file; a file missing from the manifest is not ok."""
    headers = files.select(F.col("file_name").alias("source_file"),
                           header_ok(F.col("header_line")).alias("header_ok"))
    return lines.join(headers, "source_file", "left") \
        .withColumn("header_ok", F.coalesce(F.col("header_ok"), F.lit(False)))


def reject_reason(header_ok_col: Column) -> Column:
    """The first landing rule a line breaks, in rule order; NULL for a line that lands.

    The decimal rule is applied to an array of the fields, and only on lines with a number out of the ordinary:
    written out per field, the generated method grows beyond what the JVM compiles.
    """
    decimals = [F.col(name) for name in DECIMAL_FIELDS]
    decimal_bad = ~all_short_decimals(decimals) & F.exists(F.array(*decimals), decimal_text_problem)
    return (F.when(~header_ok_col, F.lit("bad_header"))
            .when(time_text_problem(F.col("open_time")), F.lit("bad_open_time"))
            .when(time_text_problem(F.col("close_time")), F.lit("bad_close_time"))
            .when(decimal_bad, F.lit("bad_decimal"))
            .when(integer_text_problem(F.col("number_of_trades")), F.lit("bad_trade_count")))


def classify_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Delivered lines with a ``reason`` column: NULL when the line lands."""
    return with_file_headers(lines, files).withColumn("reason", reject_reason(F.col("header_ok")))


def classify_delivered(lines: DataFrame) -> DataFrame:
    """Lines that carry their file's ``header_line`` (as a delivered file does), with ``reason``."""
    return lines.withColumn("reason", reject_reason(header_ok(F.col("header_line"))))


def land_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into landed rows and rejected lines."""
    landed = classified.filter(F.col("reason").isNull()).select(*typed_columns())
    rejected = classified.filter(F.col("reason").isNotNull()) \
        .select("symbol", "source_file", "open_time", "reason")
    return landed, rejected


def classified_once(classified: DataFrame) -> DataFrame:
    """Every line as text with its `reason` and, if it lands, its typed columns as `landed`.

    Stored, this table gives both the landed rows and the rejected lines without parsing the text again.
    """
    return classified.select("symbol", "source_file", "open_time", "reason",
                             F.when(F.col("reason").isNull(), F.struct(*typed_columns())).alias("landed"))


def landed_once(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows and rejected lines like ``land_classified``, from lines stored after parsing their text once."""
    lines = tables.stored(classified_once(classified), "classified_lines")
    return lines.filter("reason is null").select("landed.*"), lines.filter("reason is not null").drop("landed")


def typed_columns() -> list[Column]:
    """Projection from the text fields to the landed schema, for lines that passed every rule.

    The rules already checked each field's format, so plain casts suffice here and the
    format patterns are evaluated once per line, in the rule filter.
    """
    open_time = F.col("open_time").try_cast("timestamp_ntz")
    columns = {
        "symbol": F.col("symbol"),
        "source_file": F.col("source_file"),
        "open_time": open_time,
        "close_time": F.col("close_time").try_cast("timestamp_ntz"),
        "number_of_trades": F.col("number_of_trades").try_cast("int"),
        "source_scale": most_places([F.col(name) for name in SCALE_FIELDS]),
        "received_at": F.col("received_at"),
        "month": first_of_month(open_time),
    }
    for name in DECIMAL_FIELDS:
        columns[name] = decimal_value(F.col(name))
    return [columns[name].alias(name) for name in LANDED_COLUMNS]


def landed_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rows landing keeps, as typed columns; repeated lines stay."""
    return classify_lines(lines, files).filter(F.col("reason").isNull()).select(*typed_columns())


def rejected_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines landing rejects, each with the first reason it fails."""
    return classify_lines(lines, files).filter(F.col("reason").isNotNull()) \
        .select("symbol", "source_file", "open_time", "reason")


def rejected_line_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per delivered file and reason, with the file's pair."""
    return rejected.groupBy("source_file", "reason").agg(
        F.min("symbol").alias("symbol"), F.count(F.lit(1)).alias("lines")) \
        .select("source_file", "reason", "symbol", "lines")
