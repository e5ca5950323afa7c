"""Checks of the delivered files against the manifest, the listing calendar and the lines.

The manifest (one row per delivered file) and the pair list are dimensions that grow
with files and listings, not with lines.  Joins of lines with them are equi-joins, so
Spark broadcasts them only while their size stays under its broadcast threshold and
falls back to a shuffled join beyond it; per-file line counts are partial aggregates, so
a file holding a large share of all lines is pre-counted on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.functions.times import parse_time
from barstats.sources.landing import header_ok

# Hourly files are named SYMBOL-1s-YYYY-MM-DD-HH.csv; daily files SYMBOL-1s-YYYY-MM-DD.csv.
HOURLY_FILE_NAME = r"-1s-[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.csv$"


def file_manifest_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file name in the manifest or among the lines, reconciling the two."""
    manifest = files.select(
        F.col("file_name"), F.col("symbol").alias("manifest_symbol"), "period_start", "period_end",
        header_ok(F.col("header_line")).alias("header_ok"))
    line_side = lines.select(F.col("source_file").alias("file_name"), "symbol",
                             parse_time(F.col("open_time")).alias("open_at"))
    per_file = line_side.join(manifest.select("file_name", "manifest_symbol", "period_start", "period_end"),
                              "file_name", "left") \
        .groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.bool_and(F.coalesce(F.col("symbol") == F.col("manifest_symbol"), F.lit(False)))
            .alias("all_symbols_match"),
            F.count_if(F.col("open_at").isNotNull()
                       & ((F.col("open_at") < F.col("period_start")) | (F.col("open_at") >= F.col("period_end"))))
            .alias("outside"))
    joined = manifest.join(per_file, "file_name", "full_outer")
    in_manifest = F.col("manifest_symbol").isNotNull() | F.col("period_start").isNotNull()
    lines_count = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        in_manifest.alias("in_manifest"),
        lines_count.alias("lines"),
        F.when(in_manifest & (lines_count > 0), F.col("all_symbols_match")).alias("symbol_matches"),
        F.when(in_manifest, F.col("header_ok")).alias("header_ok"),
        F.when(in_manifest, F.coalesce(F.col("outside"), F.lit(0)).cast("bigint")).alias("lines_outside_period"),
    )


def late_file_report(files: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Files received more than ``max_delay_hours`` after the end of the period they cover."""
    allowed = F.col("period_end") + F.make_dt_interval(F.lit(0), F.lit(max_delay_hours))
    # The interval between two wall-clock times does not depend on the session time zone.
    late = F.col("received_at") - F.col("period_end")
    delay = F.floor(F.extract(F.lit("DAY"), late) * 86_400 + F.extract(F.lit("HOUR"), late) * 3_600
                    + F.extract(F.lit("MINUTE"), late) * 60 + F.extract(F.lit("SECOND"), late))
    return files.filter(F.col("received_at") > allowed).select(
        "file_name", "symbol", "period_end", "received_at", delay.cast("bigint").alias("delay_seconds"))


def missing_files_report(files: DataFrame, pairs: DataFrame, period_start: str, period_end: str) -> DataFrame:
    """Expected daily or hourly files of each listed pair that were never delivered.

    A pair that ever delivered an hourly file is expected to deliver every hour;
    others one file per day.  Expected periods lie in ``[period_start, period_end)``, on
    or after the listing day and before the delisting day.
    """
    hourly_pairs = files.filter(F.col("file_name").rlike(HOURLY_FILE_NAME)) \
        .select("symbol").distinct().withColumn("hourly", F.lit(True))
    grains = pairs.join(hourly_pairs, "symbol", "left") \
        .withColumn("hourly", F.coalesce(F.col("hourly"), F.lit(False)))
    first = F.greatest(F.to_timestamp_ntz(F.lit(period_start)), F.col("listed_on").cast("timestamp_ntz"))
    end = F.to_timestamp_ntz(F.lit(period_end))
    stop = F.when(F.col("delisted_on").isNull(), end) \
        .otherwise(F.least(end, F.col("delisted_on").cast("timestamp_ntz")))
    step = F.when(F.col("hourly"), F.expr("INTERVAL 1 HOUR")).otherwise(F.expr("INTERVAL 1 DAY"))
    spans = grains.select("symbol", "hourly", first.alias("first_at"), stop.alias("stop_at"), step.alias("step")) \
        .filter(F.col("first_at") < F.col("stop_at"))
    # Hour grain starts on a whole hour and day grain on midnight; listing days are dates.
    expected = spans.select(
        "symbol", "hourly",
        F.explode(F.sequence("first_at", F.col("stop_at") - F.expr("INTERVAL 1 SECOND"), "step"))
        .alias("period_start"))
    delivered = files.select("symbol", "period_start").distinct()
    return expected.join(delivered, ["symbol", "period_start"], "left_anti") \
        .select("symbol", "period_start", "hourly")


def listing_window_violations(landed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Landed lines of unknown pairs or outside their pair's listing window."""
    windows = pairs.select("symbol", "listed_on", "delisted_on", F.lit(True).alias("known"))
    day = F.to_date("open_time")
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_symbol"))
              .when(day < F.col("listed_on"), F.lit("before_listing"))
              .when(F.col("delisted_on").isNotNull() & (day >= F.col("delisted_on")), F.lit("after_delisting")))
    return landed.filter(F.col("open_time").isNotNull()) \
        .select("symbol", "source_file", "open_time") \
        .join(windows, "symbol", "left") \
        .withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("symbol", "source_file", "open_time", "reason")
