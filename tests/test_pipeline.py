"""Jobs that write tables: landing, land-if-empty, month reloads, hourly upserts and layers."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from barstats.plans import jobs, pipeline
from barstats.plans.build import FeedBuild
from barstats.sources import feed, tables


def _rows(df, columns=None):
    df = df.select(*(columns or df.columns))
    return sorted(map(tuple, df.collect()), key=repr)


def test_landing_counts_add_up(spark, small_feed):
    (counts,) = pipeline.loaded_row_count(spark, small_feed).collect()
    lines = FeedBuild(spark, small_feed).lines.count()
    assert counts.landed_rows + counts.rejected_rows == lines
    assert counts.rejected_rows > 0


def test_land_if_empty_never_appends(spark, small_feed):
    target = f"raw.once_{uuid.uuid4().hex[:8]}"
    first = _rows(pipeline.land_if_empty(spark, small_feed, target))
    second = _rows(pipeline.land_if_empty(spark, small_feed, target))
    assert first == second
    assert len(first) == pipeline.land_kline_files(spark, small_feed).count()


def test_reload_completes_a_partial_landing(spark, small_feed):
    build = FeedBuild(spark, small_feed)
    name = f"reload_{uuid.uuid4().hex[:8]}"
    full = _rows(pipeline.land(build, "raw", f"{name}_full"))
    # A landing that stopped after the first months: later months are missing.
    partial = build.landed.filter(F.col("month").isNull() | (F.col("month") < F.lit("2024-01-01").cast("date")))
    tables.publish_table(partial, "raw", name, partition_by=("month",))
    months = [r.month.isoformat() for r in build.landed.select("month").distinct().collect() if r.month is not None]
    reloaded = pipeline.reload_month_partitions(build, months, "raw", name)
    assert _rows(reloaded) == full


def test_upsert_equals_a_full_build_for_any_cutoff(spark, small_feed):
    full = _rows(jobs.hourly_bars(spark, small_feed), list(pipeline.UPSERT_COLUMNS))
    for cutoff in ("2023-10-01 00:00:00", "2024-06-15 00:00:00"):
        merged = pipeline.upsert_hourly_bars(spark, small_feed, cutoff)
        assert _rows(merged) == full


def test_layer_names_are_trimmed_and_defaulted(spark, small_feed):
    assert pipeline.resolve_layer("  analytics ", "marts") == "analytics"
    assert pipeline.resolve_layer(None, "marts") == "marts"
    assert pipeline.resolve_layer("   ", "intermediate") == "intermediate"
    published = {r.table_name: r for r in pipeline.publish_layer_tables(spark, small_feed, " lab ").collect()}
    assert published["hourly_bars"].layer == "lab"
    assert published["hourly_bars"].row_count == FeedBuild(spark, small_feed).bars.count()
    assert spark.table("lab.strategy_by_hour").count() == published["strategy_by_hour"].row_count


def test_tables_without_rows_are_reported(spark, tmp_path):
    for name, schema in feed.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = pipeline.publish_layer_tables(spark, str(tmp_path), "nothing").collect()
    assert sorted(map(tuple, rows)) == [("nothing", "hourly_bars", 0), ("nothing", "strategy_by_hour", 0)]


def test_build_stops_on_failed_error_rules(spark, small_feed):
    answers = pipeline.build_and_answer(spark, small_feed, f"raw.build_{uuid.uuid4().hex[:8]}")
    report = spark.table("marts.quality_report")
    assert report.filter("status = 'fail'").count() > 0
    assert answers.count() == 0


def test_build_answers_when_rules_pass(spark, small_feed):
    build = FeedBuild(spark, small_feed)
    clean = build.landed.filter(
        F.col("open_time").isNotNull() & F.col("close").isNotNull() & F.col("low").isNotNull()
        & (F.col("low") > 0) & (F.col("high") >= F.col("low")) & (F.col("volume") >= 0)
        & F.col("volume").isNotNull() & F.col("number_of_trades").isNotNull()
        & (F.col("open") > 0) & (F.col("high") >= F.greatest("open", "close"))
        & (F.col("low") <= F.least("open", "close")) & F.col("open").isNotNull() & F.col("high").isNotNull()
        & (F.col("source_scale") <= 8))
    # Keep one print per second so no key repeats.
    clean = clean.dropDuplicates(["symbol", "open_time"])
    name = f"clean_{uuid.uuid4().hex[:8]}"
    tables.publish_table(clean, "raw", name, partition_by=("month",))
    answers = pipeline.build_and_answer(spark, small_feed, f"raw.{name}")
    report = spark.table("marts.quality_report")
    failing = report.filter("status = 'fail'").collect()
    if failing:
        assert answers.count() == 0
    else:
        summary = FeedBuild(spark, small_feed, overrides={"landed": spark.table(f"raw.{name}")}).summary
        assert answers.count() == 2 * summary.select("symbol").distinct().count()


def test_scenarios(spark, small_feed):
    checks = pipeline.scenario_parameter_checks(spark, small_feed)
    assert checks.count() == 0
    answers = pipeline.scenario_answers(spark, small_feed)
    per_scenario = {r.scenario_id: r["count"] for r in answers.groupBy("scenario_id").count().collect()}
    scenarios = FeedBuild(spark, small_feed).scenarios.collect()
    assert set(per_scenario) <= {s.scenario_id for s in scenarios}
    baseline = next(s for s in scenarios if s.fee_basis_points == 0 and s.report_decimals == 4
                    and s.start_date is None and s.symbol is None and s.loss_metric == "maximum_drawdown")
    expected = {(r.symbol, r.hour_of_day, r.headline_metric)
                for r in jobs.strategy_answers(spark, small_feed).collect()}
    got = {(r.symbol, r.hour_of_day, r.headline_metric)
           for r in answers.filter(F.col("scenario_id") == baseline.scenario_id).collect()}
    assert got == expected


def test_fee_sensitivity_matches_separate_runs(spark, small_feed):
    sensitivity = jobs.fee_sensitivity(spark, small_feed)
    for fee in (0, 50):
        q1 = {(r.symbol, r.hour_of_day, r.headline_metric)
              for r in jobs.strategy_answers(spark, small_feed, fee).filter("question like 'Q1%'").collect()}
        got = {(r.symbol, r.best_hour, r.total_compounded_return)
               for r in sensitivity.filter(F.col("fee_basis_points") == fee).collect()}
        assert got == q1


def test_start_date_sensitivity_matches_separate_runs(spark, small_feed):
    sensitivity = jobs.start_date_sensitivity(spark, small_feed)
    for start in ("2023-07-01", "2024-03-01"):
        expected = {(r.symbol, r.hour_of_day, r.total_compounded_return)
                    for r in jobs.windowed_ranking(spark, small_feed, start).filter("position = 1").collect()}
        got = {(r.symbol, r.best_hour, r.total_compounded_return)
               for r in sensitivity.filter(F.col("start_date") == F.lit(start).cast("date")).collect()}
        assert got == expected
