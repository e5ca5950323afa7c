"""Results that must not depend on the session zone, and faults that must not pass unseen; all rows are made up."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barstats.functions.times import wall_clock
from barstats.operators import quality
from barstats.plans import pipeline
from barstats.plans.build import FeedBuild
from barstats.sources import manifest, tables


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_keep_their_wall_clock(new_york):
    row = new_york.range(1).select(wall_clock(datetime(2024, 1, 1, 12)).cast("string"), wall_clock(None)).first()
    assert tuple(row) == ("2024-01-01 12:00:00", None)


def test_lateness_across_a_clock_change(new_york):
    files = new_york.sql("""SELECT 'f' file_name, 's' symbol, TIMESTAMP_NTZ'2024-03-10 00:00:00' period_end,
                            TIMESTAMP_NTZ'2024-03-11 02:30:00' received_at""")
    assert manifest.late_file_report(files).first().delay_seconds == 95_400


def test_ratio_with_a_missing_low_is_not_flagged(spark):
    row = spark.sql("""SELECT 1.0 volume, 90.0 quote_asset_volume, CAST(NULL AS DECIMAL(18, 8)) low, 10.0 high,
                       0.0 taker_buy_base_asset_volume, 0.0 taker_buy_quote_asset_volume,
                       TIMESTAMP_NTZ'2024-01-01 00:00:00' open_time, TIMESTAMP_NTZ'2024-01-01 00:00:01' close_time""")
    flag = quality.source_trust_flags()["ratio_outside_range"]
    assert [r[0] for r in row.unionAll(row.withColumn("low", F.lit(5.0))).select(flag).collect()] == [False, True]


def test_reload_empties_a_month_without_rows(spark, small_feed):
    build, name = FeedBuild(spark, small_feed), f"reload_{uuid.uuid4().hex[:8]}"
    pipeline.land(build, "my_layer", name)
    assert tables.table_exists(spark, "my_layer", name) and not tables.table_exists(spark, "no-such layer", name)
    kept = build.table("kline_rows").filter(~F.col("open_time").startswith("2024-01"))
    less = FeedBuild(spark, small_feed, overrides={"kline_rows": kept})
    stored = pipeline.reload_month_partitions(less, ["2024-01-01", "2024-02-01"], "my_layer", name)
    expected = build.landed.filter("month is null or month <> DATE'2024-01-01'").count()
    assert stored.filter("month = DATE'2024-01-01'").isEmpty() and stored.count() == expected
