"""Jobs that write: landing, reloads, upserts, layer publishing, scenarios and the full build.

Landing targets are external Parquet tables partitioned by ``month`` (the first day of
the open time's month), so a reload rewrites only the months it names and readers can
prune months.  Jobs that read a table and then replace part of it first cut the lineage
with a reliable checkpoint, because Spark cannot overwrite files a plan still reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from barstats.functions.decimals import ratio_type
from barstats.functions.times import first_of_month, hour_start
from barstats.operators import bars as bar_ops
from barstats.operators import quality, reports
from barstats.operators import strategy as strategy_ops
from barstats.plans import jobs
from barstats.plans.build import INTERMEDIATE_LAYER, MARTS_LAYER, RAW_LAYER, FeedBuild
from barstats.sources import csv_files, landing, tables

# The scenario rules as one SQL statement, for cross-checking scenario_rule_checks.
SCENARIO_RULE_CHECKS_SQL = (Path(__file__).parent / "scenario_rule_checks.sql").read_text()

LANDED_TABLE = "kline_landed"
REJECTED_TABLE = "kline_rejected"
CSV_TABLE = "kline_csv"
QUALITY_TABLE = "quality_report"
# Bumped whenever a landing rule changes, so targets named after a feed are landed afresh.
LANDING_RULES_VERSION = 1

FEE_RANGE = (0, 100)
DECIMALS_RANGE = (2, 8)


def feed_target_name(prefix: str, feed_dir: str) -> str:
    """A table name tied to one feed folder and the landing rules version."""
    digest = hashlib.sha1(f"{feed_dir.rstrip('/')}|{LANDING_RULES_VERSION}".encode()).hexdigest()[:12]
    return f"{prefix}_{digest}"


# landing ----------------------------------------------------------------------------------

def land(build: FeedBuild, layer: str = RAW_LAYER, name: str = LANDED_TABLE) -> DataFrame:
    """Full refresh of the landed table, partitioned by month; returns the stored rows."""
    return tables.publish_table(build.landed, layer, name, partition_by=("month",))


def quarantine(build: FeedBuild, layer: str = RAW_LAYER, name: str = REJECTED_TABLE) -> DataFrame:
    """Full refresh of the quarantine of rejected lines; returns the stored rows."""
    return tables.publish_table(build.rejected, layer, name)


def land_lines(classified: DataFrame, layer: str, name: str, rejected_name: str) -> tuple[DataFrame, DataFrame]:
    """Full refresh of the landed table and its quarantine from classified lines, whose text is parsed once.

    The landed table comes last, so once it has rows both are complete.
    """
    landed, rejected = landing.landed_once(classified)
    quarantined = tables.publish_table(rejected, layer, rejected_name)
    return tables.publish_table(landed, layer, name, partition_by=("month",)), quarantined


def loaded_counts(landed: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: landed and rejected line counts, from one pass over both tables."""
    tagged = landed.select(F.lit(1).alias("landed"), F.lit(0).alias("rejected")) \
        .unionByName(rejected.select(F.lit(0).alias("landed"), F.lit(1).alias("rejected")))
    return tagged.agg(F.coalesce(F.sum("landed"), F.lit(0)).cast("bigint").alias("landed_rows"),
                      F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected_rows"))


def land_kline_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land every line (full refresh), quarantine rejected lines; return the landed table."""
    return land_lines(FeedBuild(spark, feed_dir).classified, RAW_LAYER, LANDED_TABLE, REJECTED_TABLE)[0]


def rejected_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quarantine(FeedBuild(spark, feed_dir))


def loaded_row_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loaded_counts(*land_lines(FeedBuild(spark, feed_dir).classified, RAW_LAYER, LANDED_TABLE, REJECTED_TABLE))


def target_has_rows(spark: SparkSession, layer: str, name: str) -> bool:
    return tables.table_exists(spark, layer, name) and not tables.read_table(spark, layer, name).isEmpty()


def land_into_empty(build: FeedBuild, layer: str, name: str) -> DataFrame:
    """Land only when the target is missing or empty; otherwise return it untouched."""
    if target_has_rows(build.spark, layer, name):
        return tables.read_table(build.spark, layer, name)
    return land_lines(build.classified, layer, name, f"{name}_rejected")[0]


def land_if_empty(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Land the feed into ``target`` (``layer.name``) only if that table is missing or empty."""
    layer, name = _split_target(target or f"{RAW_LAYER}.{feed_target_name('kline_landed_once', feed_dir)}")
    return land_into_empty(FeedBuild(spark, feed_dir), layer, name)


def _split_target(target: str) -> tuple[str, str]:
    layer, _, name = target.partition(".")
    if not name:
        return RAW_LAYER, layer
    return layer, name


def replace_partitions(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Overwrite only the partitions of ``layer.name`` that ``df`` holds rows for.

    ``insertInto`` keeps the catalog's partition list in step with the files; it takes the
    overwrite mode from the session, so dynamic mode is set for this one write.
    """
    spark = df.sparkSession
    target = tables.qualified(layer, name)
    columns = spark.table(target).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(target)
    return spark.table(target)


def clear_month(landed: DataFrame, month: str, layer: str, name: str) -> None:
    """Empty one month's partition, which a reload without rows for that month would leave as it is."""
    spark = landed.sparkSession
    columns = [c for c in spark.table(tables.qualified(layer, name)).columns if c != "month"]
    spark.sql(f"INSERT OVERWRITE {tables.qualified(layer, name)} PARTITION (month = DATE'{date.fromisoformat(month)}') "
              "SELECT * FROM {none}", none=landed.select(*columns).limit(0))


def reload_month_partitions(build: FeedBuild, months: Sequence[str], layer: str, name: str) -> DataFrame:
    """Re-land the listed months into ``layer.name``, replacing only those month partitions.

    A missing target is landed in full first.  Rows of other months, and rows without
    an open time (NULL month), are not touched.
    """
    if not tables.table_exists(build.spark, layer, name):
        land(build, layer, name)
    wanted = [F.to_date(F.lit(m)) for m in months]
    for month in months:
        clear_month(build.landed, month, layer, name)
    fresh = build.landed.filter(F.col("month").isin(*wanted))
    return replace_partitions(fresh, layer, name)


RELOAD_COLUMNS = ("symbol", "source_file", "open_time", "open", "close", "volume", "number_of_trades",
                  "source_scale", "month")


def reload_months(spark: SparkSession, feed_dir: str,
                  months: Sequence[str] = ("2023-07-01", "2024-01-01", "2024-06-01")) -> DataFrame:
    name = feed_target_name("kline_reload", feed_dir)
    reloaded = reload_month_partitions(FeedBuild(spark, feed_dir), months, RAW_LAYER, name)
    return reloaded.select(*RELOAD_COLUMNS)


# hourly upsert ------------------------------------------------------------------------------

UPSERT_COLUMNS = ("key", "symbol", "trade_date", "hour_of_day", "bar_open", "bar_high", "bar_low",
                  "bar_close", "volume", "observed_seconds", "trade_count", "has_open_boundary",
                  "has_close_boundary")


def _pair_hours(landed: DataFrame) -> DataFrame:
    return landed.select("symbol", hour_start(F.col("open_time")).alias("hour_start_at")).distinct()


def _with_bar_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", first_of_month(F.col("hour_start_at")))


def _same_pair_hour(left: DataFrame, right: DataFrame) -> Column:
    return (left["symbol"] == right["symbol"]) & left["hour_start_at"].eqNullSafe(right["hour_start_at"])


def upsert_pair_hours(build: FeedBuild, new_landed: DataFrame, layer: str, name: str) -> DataFrame:
    """Recompute every pair-hour touched by ``new_landed`` from all its lines; replace by key.

    Only the month partitions holding a touched pair-hour are rewritten; inside them the
    untouched bars are copied as stored.  The merged rows are checkpointed before the
    partitions are replaced, because the merge reads the table it overwrites.
    """
    spark = build.spark
    touched = _pair_hours(new_landed)
    all_landed = build.landed.withColumn("hour_start_at", hour_start(F.col("open_time")))
    affected_lines = all_landed.join(touched, ["symbol", "hour_start_at"], "left_semi")
    null_hours = all_landed.filter(F.col("hour_start_at").isNull()) \
        .join(touched.filter(F.col("hour_start_at").isNull()).select("symbol"), "symbol", "left_semi")
    recomputed = _with_bar_month(bar_ops.hourly_bars(bar_ops.second_bars(
        affected_lines.unionByName(null_hours).drop("hour_start_at"))))
    stored = tables.read_table(spark, layer, name)
    months = touched.select(first_of_month(F.col("hour_start_at")).alias("month")).distinct()
    in_months = stored.join(months, stored["month"].eqNullSafe(months["month"]), "left_semi")
    kept = in_months.join(touched, _same_pair_hour(in_months, touched), "left_anti")
    merged = tables.cut_lineage(kept.unionByName(recomputed.select(*stored.columns)))
    return replace_partitions(merged, layer, name)


def upsert_hourly_bars(spark: SparkSession, feed_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Build the hourly table from files received up to ``cutoff``, then merge the later files."""
    build = FeedBuild(spark, feed_dir)
    received = F.col("received_at") <= F.to_timestamp_ntz(F.lit(cutoff))
    early = FeedBuild(spark, feed_dir, overrides={"kline_rows": build.lines.filter(received)})
    name = feed_target_name("hourly_bars_upsert", feed_dir)
    tables.publish_table(_with_bar_month(early.bars), INTERMEDIATE_LAYER, name, partition_by=("month",))
    late = landing.landed_rows(build.lines.filter(~received), build.files)
    merged = upsert_pair_hours(build, late, INTERMEDIATE_LAYER, name)
    return merged.select(*UPSERT_COLUMNS)


# layers and the full build -------------------------------------------------------------------

def resolve_layer(layer: str | None, default: str) -> str:
    """A layer name trimmed of surrounding blanks; NULL or empty means ``default``."""
    trimmed = (layer or "").strip()
    return trimmed or default


def publish_layer_tables(spark: SparkSession, feed_dir: str, layer: str | None = None) -> DataFrame:
    """Write hourly bars and the strategy summary under a layer; one row per table written."""
    build = FeedBuild(spark, feed_dir)
    hourly_layer = resolve_layer(layer, INTERMEDIATE_LAYER)
    summary_layer = resolve_layer(layer, MARTS_LAYER)
    hourly = jobs.publish_hourly_bars(build, hourly_layer)
    summary = tables.publish_table(
        FeedBuild(spark, feed_dir, overrides={"bars": hourly}).summary, summary_layer, jobs.SUMMARY_TABLE)
    return _row_count(hourly, hourly_layer, jobs.HOURLY_TABLE) \
        .unionByName(_row_count(summary, summary_layer, jobs.SUMMARY_TABLE))


def _row_count(table: DataFrame, layer: str, name: str) -> DataFrame:
    """One row, also for a table without rows."""
    return table.agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")


def build_and_answer(spark: SparkSession, feed_dir: str, target: str | None = None,
                     fee_basis_points: int = 0, report_decimals: int = 4) -> DataFrame:
    """The whole job: land if empty, build every layer, check every rule, answer Q1 and Q2.

    Returns no answers when an error rule fails; the quality report is written first.
    """
    layer, name = _split_target(target or f"{RAW_LAYER}.{feed_target_name('kline_landed_build', feed_dir)}")
    landed = land_into_empty(FeedBuild(spark, feed_dir), layer, name)
    summary, report = build_layers(FeedBuild(spark, feed_dir, fee_basis_points, report_decimals, overrides={"landed": landed}))
    return answers_if_passed(summary, report, report_decimals)


def build_layers(build: FeedBuild) -> tuple[DataFrame, DataFrame]:
    """Store the hourly bars, the strategy summary and the quality report of landed rows; returns the last two."""
    tables.publish_view(build.seconds, jobs.SECOND_BARS_VIEW)
    # stored, as the bars and several rules read them: repeats are removed once
    build = replace(build, overrides={**build.overrides, "seconds": tables.stored(build.seconds, "second_bars")})
    hourly = jobs.publish_hourly_bars(build)
    stored = replace(build, overrides={**build.overrides, "bars": hourly})
    summary = jobs.publish_summary(stored)
    report = tables.publish_table(
        quality.quality_report(stored.landed, stored.seconds, hourly, stored.trades, stored.curve, summary),
        MARTS_LAYER, QUALITY_TABLE)
    return summary, report


def answers_if_passed(summary: DataFrame, report: DataFrame, report_decimals: int) -> DataFrame:
    """The answers to Q1 and Q2; none when an error rule failed."""
    if not quality.failed_error_rules(report).isEmpty():
        return summary.sparkSession.createDataFrame([], reports_answer_schema(report_decimals))
    return reports.strategy_answers(summary)


def land_csv_files(spark: SparkSession, folder: str, files: DataFrame, target: str = f"{RAW_LAYER}.{CSV_TABLE}") -> DataFrame:
    """Land every CSV file of a folder (full refresh), partitioned by month; returns the landed table.

    files: the manifest, which gives the pair and arrival of each file by its name.  Beside the target
    stand its reports: `_headers` (each file's first line and whether it is the expected one), `_rejected`
    (lines with their reason) and `_counts`.
    """
    layer, name = _split_target(target)
    text = csv_files.stored_text(spark, folder)
    headers = tables.stored(csv_files.first_lines(text), "csv_headers")
    tables.publish_table(landing.check_file_headers(headers), layer, f"{name}_headers")
    stored, quarantined = land_lines(csv_files.classified_lines(text, headers, files), layer, name, f"{name}_rejected")
    tables.publish_table(loaded_counts(stored, quarantined), layer, f"{name}_counts")
    return stored


def answers_from_csv(spark: SparkSession, folder: str, files: DataFrame, target: str, fee_basis_points: int = 0,
                     report_decimals: int = 4, stop_on_failure: bool = True) -> DataFrame:
    """From a folder of CSV files to the answers to Q1 and Q2, with the number of data rules that failed.

    The files are landed only if the target is missing or empty.  With ``stop_on_failure`` there are no
    answers when an error rule fails; the quality report is written first.
    """
    layer, name = _split_target(target)
    if not target_has_rows(spark, layer, name):
        land_csv_files(spark, folder, files, target)
    landed = tables.read_table(spark, layer, name)
    summary, report = build_layers(FeedBuild(spark, folder, fee_basis_points, report_decimals, overrides={"landed": landed}))
    answers = answers_if_passed(summary, report, report_decimals) if stop_on_failure else reports.strategy_answers(summary)
    return answers.withColumn("failed_rules", F.lit(report.filter(F.col("status") == "fail").count()).cast(IntegerType()))


def reports_answer_schema(report_decimals: int) -> StructType:
    return StructType([
        StructField("symbol", StringType()),
        StructField("question", StringType()),
        StructField("hour_of_day", IntegerType()),
        StructField("headline_metric", ratio_type(report_decimals)),
        StructField("trading_days", IntegerType()),
        StructField("first_trade_date", DateType()),
        StructField("last_trade_date", DateType()),
    ])


# scenarios ---------------------------------------------------------------------------------

def scenario_rule_checks(scenarios: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per stored parameter set and rule it breaks."""
    known = pairs.select(F.col("symbol").alias("known_symbol")).distinct()
    checked = scenarios.join(known, scenarios["symbol"] == known["known_symbol"], "left")
    metric_known = F.col("loss_metric").isin(*reports.LOSS_METRICS)
    rules = [
        ("fee_range", F.col("fee_basis_points").between(*FEE_RANGE)),
        ("decimals_range", F.col("report_decimals").between(*DECIMALS_RANGE)),
        ("loss_metric_known", metric_known),
        ("symbol_known", F.col("symbol").isNull() | F.col("known_symbol").isNotNull()),
    ]
    broken = F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(rule)) for rule, ok in rules])
    return checked.select("scenario_id", F.explode(F.array_compact(broken)).alias("rule"))


def scenario_parameter_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir)
    return scenario_rule_checks(build.scenarios, build.pairs)


def runnable_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios whose fee and decimals lie in the documented ranges; others are rejected."""
    return scenarios.filter(F.col("fee_basis_points").between(*FEE_RANGE)
                            & F.col("report_decimals").between(*DECIMALS_RANGE))


def scenario_answers_for(bars: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Q1 and the scenario's chosen loss question per scenario and pair.

    Each scenario is attached to the pairs it covers (every pair when its symbol is
    NULL) by an equi-join on the pair, so the hourly bars are never crossed with the
    scenario table; fee, decimals and start date then travel as columns, and all
    scenarios share one plan.
    """
    params = runnable_scenarios(scenarios).select(
        "scenario_id", F.col("symbol").alias("scenario_symbol"), "fee_basis_points", "report_decimals",
        "start_date", "loss_metric")
    symbols = bars.select("symbol").distinct()
    per_pair = params.join(symbols, F.col("scenario_symbol").isNull()
                           | (F.col("scenario_symbol") == F.col("symbol")), "inner")
    expanded = bars.filter(bar_ops.tradeable(bars)).join(per_pair, "symbol")
    keys = ("scenario_id", "report_decimals", "symbol")
    trades = strategy_ops.daily_trades(expanded.withColumnRenamed("start_date", "scenario_start"),
                                       F.col("fee_basis_points"), F.col("report_decimals"),
                                       (*keys, "scenario_start"))
    trades = trades.filter(F.col("scenario_start").isNull() | (F.col("trade_date") >= F.col("scenario_start"))) \
        .drop("scenario_start")
    summary = strategy_ops.strategy_by_hour(trades, F.col("report_decimals"), keys)
    q1 = reports.strategy_answers(summary, keys).filter(F.col("question") == reports.Q1) \
        .select(*keys, F.lit("Q1").alias("question"), F.lit(None).cast("string").alias("loss_metric"),
                "hour_of_day", "headline_metric", "trading_days", "first_trade_date", "last_trade_date")
    losses = reports.best_by_loss_metric(summary, keys) \
        .join(params.select("scenario_id", F.col("loss_metric").alias("chosen")), "scenario_id") \
        .filter(F.col("loss_metric") == F.col("chosen")) \
        .select(*keys, F.lit("Q2").alias("question"), "loss_metric", "hour_of_day", "headline_metric",
                "trading_days", "first_trade_date", "last_trade_date")
    return q1.unionByName(losses).select(
        "scenario_id", "symbol", "question", "loss_metric", "hour_of_day",
        F.col("headline_metric").cast("decimal(18,8)").alias("headline_metric"),
        "trading_days", "first_trade_date", "last_trade_date")


def scenario_answers(spark: SparkSession, feed_dir: str) -> DataFrame:
    build = FeedBuild(spark, feed_dir).with_stored_bars()
    return scenario_answers_for(build.bars, build.scenarios)
