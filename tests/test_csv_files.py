"""CSV files landed and answered from: headers, field counts, quoting, late files and stops.  All files are made up here."""

from __future__ import annotations

import itertools
import os
import random
import uuid
from datetime import datetime, timedelta

import pytest

from barstats.operators import bars
from barstats.plans import pipeline
from barstats.sources import tables
from barstats.sources.landing import EXPECTED_HEADER

ARRIVED = datetime(2024, 2, 1)


def line(at: str, open_: str = "1.5", close: str = "1.5", trades: str = "3") -> str:
    return f"{at},{open_},2,1,{close},10,{at},15,{trades},5,7.5,0"


def manifest(spark, names, symbol="AAAUSDQ"):
    return spark.createDataFrame([(name, symbol, ARRIVED) for name in names], "file_name string, symbol string, received_at timestamp_ntz")


def write(folder, name: str, text: str, order: int = 0) -> None:
    path = folder / name
    path.write_bytes(text.encode())
    os.utime(path, (1_700_000_000 + order,) * 2)


@pytest.fixture
def landed(spark, tmp_path):
    """Lands the given files; returns the landed rows, the rejected lines and the header report."""
    def land(files: dict[str, str], known=None):
        for name, text in files.items():
            write(tmp_path, name, text)
        target = f"raw.csv_{uuid.uuid4().hex[:8]}"
        rows = pipeline.land_csv_files(spark, str(tmp_path), manifest(spark, files if known is None else known), target).collect()
        (counts,) = spark.table(f"{target}_counts").collect()
        rejected = spark.table(f"{target}_rejected").collect()
        assert (counts.landed_rows, counts.rejected_rows) == (len(rows), len(rejected))
        return rows, rejected, {r.file_name: r for r in spark.table(f"{target}_headers").collect()}
    return land


def test_only_lines_of_twelve_fields_land(landed):
    good = line("2024-01-01 05:00:00")
    text = "\n".join([EXPECTED_HEADER, good, good, good.rsplit(",", 1)[0], good + ",", "", "#" + good, "," * 30_000, "," * 11,
                      good.replace("1.5", '" 1.5 "', 1), good.replace("1.5", '"1,5"', 1), good.replace("1.5", '""', 1), EXPECTED_HEADER])
    rows, rejected, _ = landed({"a.csv": text})
    assert sorted((r.open_time is None, r.open is None) for r in rows) == [(False, False)] * 3 + [(True, True)]
    assert {(r.symbol, r.source_file, r.received_at) for r in rows} == {("AAAUSDQ", "a.csv", ARRIVED)}
    reasons = sorted(r.reason for r in rejected)
    # the field with a comma, the empty text, the line with a mark before its time and the repeated header
    assert reasons == ["bad_decimal"] * 2 + ["bad_field_count"] * 4 + ["bad_open_time"] * 2


@pytest.mark.parametrize("header", ["\ufeff" + EXPECTED_HEADER, EXPECTED_HEADER + "\r", "", EXPECTED_HEADER.lower(), '"' + EXPECTED_HEADER + '"'])
def test_a_wrong_header_rejects_the_whole_file(landed, header):
    good = line("2024-01-01 05:00:00")
    rows, rejected, headers = landed({"wrong +1%.csv": f"{header}\n{good}\n1,2\n{header}\n", "right.csv": f"{EXPECTED_HEADER}\n{good}", "none.csv": ""})
    assert [r.source_file for r in rows] == ["right.csv"]
    assert [(r.source_file, r.reason) for r in rejected] == [("wrong +1%.csv", "bad_header")] * 3
    assert headers["wrong +1%.csv"].found == header
    assert {name: r.ok for name, r in headers.items()} == {"wrong +1%.csv": False, "right.csv": True}


def test_files_read_in_parts_keep_their_first_line(spark, landed):
    start = datetime(2024, 1, 1)
    lines = [line(str(start + timedelta(seconds=k))) for k in range(3000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows, rejected, _ = landed({"a.csv": "\n".join([EXPECTED_HEADER, *lines]), "b.csv": "\ufeff" + "\n".join([EXPECTED_HEADER, *lines])}, ["a.csv"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.open_time for r in rows) == [start + timedelta(seconds=k) for k in range(3000)]
    assert [(r.symbol, r.reason) for r in rejected] == [(None, "bad_header")] * 3000


def test_a_filled_table_of_an_earlier_session_stays(spark, tmp_path):
    write(tmp_path, "a.csv", f"{EXPECTED_HEADER}\n{line('2024-01-01 05:00:00')}\n")
    files, name = manifest(spark, ["a.csv"]), f"csv_{uuid.uuid4().hex[:8]}"
    pipeline.land_csv_files(spark, str(tmp_path), files, f"raw.{name}")
    spark.sql(f"DROP TABLE raw.{name}")  # an external table: its files stay, as after a new session's start
    assert pipeline.target_has_rows(spark, "raw", name)
    (row,) = tables.read_table(spark, "raw", name).collect()
    assert (row.symbol, str(row.month)) == ("AAAUSDQ", "2024-01-01")
    assert not pipeline.target_has_rows(spark, "raw", name + "_never_landed")


def test_answers_of_a_flawed_feed_only_when_asked(spark, tmp_path):
    write(tmp_path, "a.csv", "\n".join([EXPECTED_HEADER, line("2024-01-01 05:00:00"), line("2024-01-01 05:59:59", close="1.8"),
                                        line("2024-01-01 06:00:00", open_="-1")]))
    files, target = manifest(spark, ["a.csv"]), f"raw.csv_{uuid.uuid4().hex[:8]}"
    assert pipeline.answers_from_csv(spark, str(tmp_path), files, target).count() == 0
    (tmp_path / "a.csv").write_text("not read again")
    rows = pipeline.answers_from_csv(spark, str(tmp_path), files, target, stop_on_failure=False).collect()
    assert [(r.hour_of_day, str(r.headline_metric)) for r in rows] == [(5, "0.2000"), (5, "0.0000")]
    assert {r.failed_rules for r in rows} == {spark.table("marts.quality_report").filter("status = 'fail'").count()}
    assert rows[0].failed_rules > 0


def made_up_days() -> list[str]:
    """Text of 8 files in random order of time: hours split between files, repeated lines, and a late price that ends a trade."""
    rng = random.Random(3)
    lines = []
    for day, hour in itertools.product(range(1, 7), (4, 5)):
        at = datetime(2024, 1, day, hour)
        price = rng.uniform(1, 2)
        lines += [line(str(at + timedelta(seconds=s)), f"{price:.4f}", f"{price * rng.uniform(0.9, 1.1):.4f}") for s in (0, 1800, 3599)]
    rng.shuffle(lines)
    return [*("\n".join([EXPECTED_HEADER, *lines[k::7], *rng.sample(lines, 2)]) for k in range(7)),
            f"{EXPECTED_HEADER}\n{line('2024-01-02 04:00:00', open_='0')}"]
