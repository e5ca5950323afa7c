"""Landing rules on hand-made kline lines (all values below are made up for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from barstats.functions.decimals import MOST_PLACES, most_places, written_scale
from barstats.operators import bars
from barstats.sources import feed, landing
from barstats.sources.feed import FEED_FILES, KLINE_ROWS

GOOD = ["2024-01-02 03:00:00", "42013.50000000", "42020.00000000", "42000.00000000", "42010.00000000",
        "1.50000000", "2024-01-02 03:00:00.999", "63020.25", "17", "0.5", "21006.0", "0"]
RECEIVED = datetime(2024, 1, 3, 1, 0, 0)


def line(file="PAIR-1s-2024-01-02.csv", **changes):
    fields = dict(zip(KLINE_ROWS.fieldNames()[2:14], GOOD))
    fields.update(changes)
    return ("PAIR", file, *fields.values(), RECEIVED)


def manifest(spark, header=landing.EXPECTED_HEADER, name="PAIR-1s-2024-01-02.csv"):
    return spark.createDataFrame([(name, "PAIR", datetime(2024, 1, 2), datetime(2024, 1, 3), header, RECEIVED)],
                                 FEED_FILES)


def classify(spark, lines, files=None):
    files = files if files is not None else manifest(spark)
    return landing.classify_lines(spark.createDataFrame(lines, KLINE_ROWS), files)


def reasons(spark, lines, files=None):
    return [r.reason for r in classify(spark, lines, files).collect()]


def test_clean_line_lands_with_typed_values(spark):
    (row,) = landing.landed_rows(spark.createDataFrame([line()], KLINE_ROWS), manifest(spark)).collect()
    assert row.open == D("42013.5") and row.number_of_trades == 17
    assert row.open_time == datetime(2024, 1, 2, 3) and row.month.isoformat() == "2024-01-01"
    assert row.source_scale == 8


def test_header_must_match_exactly(spark):
    for header in [landing.EXPECTED_HEADER.lower(), landing.EXPECTED_HEADER + "\r", "﻿" + landing.EXPECTED_HEADER,
                   landing.EXPECTED_HEADER + ",Extra", landing.EXPECTED_HEADER.rsplit(",", 1)[0],
                   landing.EXPECTED_HEADER.replace(",", ", "), None]:
        assert reasons(spark, [line()], manifest(spark, header)) == ["bad_header"]
    assert reasons(spark, [line(file="UNLISTED.csv")]) == ["bad_header"]


def test_time_formats(spark):
    assert reasons(spark, [line(open_time="2024-01-02T03:00:00")]) == [None]
    assert reasons(spark, [line(open_time="2024-01-02 03:00:00.000")]) == [None]
    assert reasons(spark, [line(open_time=None)]) == [None]
    assert reasons(spark, [line(open_time="1704164400000")]) == ["bad_open_time"]
    assert reasons(spark, [line(open_time="2023-02-30 03:00:00")]) == ["bad_open_time"]
    assert reasons(spark, [line(close_time="03:00:00")]) == ["bad_close_time"]
    assert reasons(spark, [line(open_time="2024-01-02 03:00:00\n")]) == ["bad_open_time"]
    assert reasons(spark, [line(close_time="2024-01-02 03:00:00.999\r")]) == ["bad_close_time"]


def test_decimal_and_trade_count_rules(spark):
    assert reasons(spark, [line(open=" 42013.5 ")]) == [None]
    assert reasons(spark, [line(volume="1.5e-05")]) == [None]
    assert reasons(spark, [line(volume="-1")]) == [None]
    assert classify(spark, [line(volume="0e-2147483648")]).select(*landing.typed_columns()).first().volume == 0
    assert reasons(spark, [line(ignore="x7#junk")]) == ["bad_decimal"]
    assert reasons(spark, [line(high="1e40")]) == ["bad_decimal"]
    assert reasons(spark, [line(number_of_trades="12.0")]) == ["bad_trade_count"]
    assert reasons(spark, [line(number_of_trades="99999999999")]) == ["bad_trade_count"]
    assert reasons(spark, [line(open_time="bad", number_of_trades="12.0")]) == ["bad_open_time"]


def test_written_scale(spark):
    values = ["1.123456789", "1.000000000", "1e-9", "1.5e-05", "42013.5", "7", None, " 1.50\t", "\t2.5E-3 ", "3e2",
              "0e-2147483648", "0e-99999999999999999999", "0e99999999999999999999"]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(written_scale(F.col("t")).alias("s"))
    assert [r.s for r in rows.collect()] == [9, 9, 9, 6, 1, 0, None, 2, 4, 0, MOST_PLACES, MOST_PLACES, 0]


def test_most_places_of_several_numbers(spark):
    rows = [("1.50", "7"), ("1.5e-05", "7.25"), (None, "1.5"), (None, None), (" 1.125 ", "2"), ("3.", "12")]
    found = spark.createDataFrame(rows, "a string, b string").select(most_places([F.col("a"), F.col("b")]).alias("p"))
    assert [r.p for r in found.collect()] == [2, 6, 1, None, 3, 0]


def test_a_line_break_within_a_number_is_never_overlooked(spark):
    assert reasons(spark, [line(open="1\n2"), line(open="1\n2", high=None), line(open="1\n", high="")]) == ["bad_decimal"] * 3


def test_generated_methods_are_small_enough_to_be_compiled(spark, small_feed):
    lines = landing.classify_lines(feed.kline_rows(spark, small_feed), feed.feed_files(spark, small_feed))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        stages = landing.classified_once(lines)._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.size())]
    assert max(sizes) <= 8000  # the JVM only interprets longer methods


def test_repeats_compare_as_numbers(spark):
    lines = [line(), line(open="42013.5", high="42020", low="42000", close="42010", volume="1.5"),
             line(ignore="1", quote_asset_volume="1")]
    landed = landing.landed_rows(spark.createDataFrame(lines, KLINE_ROWS), manifest(spark))
    assert landed.count() == 3
    assert bars.second_bars(landed).count() == 1


def test_conflicting_prints_stay_and_share_a_key(spark):
    lines = [line(), line(number_of_trades="18", close="42011")]
    seconds = bars.second_bars(landing.landed_rows(spark.createDataFrame(lines, KLINE_ROWS), manifest(spark)))
    rows = seconds.collect()
    assert len(rows) == 2 and rows[0].key == rows[1].key
    (conflict,) = bars.conflicting_second_prints(seconds).collect()
    assert conflict.prints == 2 and conflict.distinct_closes == 2


def test_landed_plus_rejected_is_every_line(spark):
    lines = [line(), line(open_time="x"), line(ignore="junk"), line()]
    df = spark.createDataFrame(lines, KLINE_ROWS)
    assert landing.landed_rows(df, manifest(spark)).count() + landing.rejected_lines(df, manifest(spark)).count() == 4


def test_second_key_text_trims_the_fraction(spark):
    lines = [line(open_time="2024-01-02 03:00:00.500"), line(open_time="2024-01-02 03:00:01.000")]
    seconds = bars.second_bars(landing.landed_rows(spark.createDataFrame(lines, KLINE_ROWS), manifest(spark)))
    import hashlib
    keys = {r.key for r in seconds.collect()}
    assert keys == {hashlib.md5(b"PAIR-2024-01-02 03:00:00.5").hexdigest(),
                    hashlib.md5(b"PAIR-2024-01-02 03:00:01").hexdigest()}


def _rule_accepts(text):
    """The landing rule for decimal text, written out directly."""
    import re
    from decimal import ROUND_HALF_UP, Decimal, localcontext
    if not re.fullmatch(r"[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*", text):
        return False
    value = Decimal(text.strip(" \t"))
    if abs(value) >= Decimal(10) ** 21:
        return False
    with localcontext() as ctx:
        ctx.prec = 120
        value = value.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)
    return abs(value) < Decimal(10) ** 20


def test_fast_decimal_check_equals_the_pattern_rule(spark):
    import random
    from barstats.functions.decimals import parse_decimal
    rng = random.Random(11)
    pieces = ["0", "1", "9", "42", "5", ".", ".", "e", "E", "+", "-", " ", "\t", "x", "00", "e5", "e-3", "1e2"]
    texts = {"".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))) for _ in range(4000)}
    texts |= {"1e", "e1", "+.5", "-5.", ".", "+", "1.2.3", " 7 ", "7 7", "\t7", "1e+05", "123456789012345678901",
              "99999999999999999999.9999999999999999995", "0.0000000000000000005", "-0.0000000000000000005",
              "1\n", "1\r", "1\r\n", " 1 \n", "0e500", "-0.0E+99999", "1e-500", "1e500"}
    texts = sorted(t for t in texts if len(t) < 40)
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal(F.col("t")).alias("v"))
    got = {r.t: r.v is not None for r in df.collect()}
    mismatched = [t for t in texts if got[t] != _rule_accepts(t)]
    assert not mismatched, mismatched[:20]
