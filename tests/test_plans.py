"""Physical-plan properties that keep the jobs fast at scale."""

from __future__ import annotations

import re

from barstats.plans import jobs
from barstats.plans.build import FeedBuild


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


def test_core_chain_has_no_python_and_no_list_collection(spark, small_feed):
    build = FeedBuild(spark, small_feed)
    for df in (build.seconds, build.bars, build.trades, build.summary):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "collect_list" not in text


def test_dedup_and_resample_take_two_shuffles_with_map_side_combine(spark, small_feed):
    text = plan_text(FeedBuild(spark, small_feed).bars)
    assert exchanges(text) == 2
    assert text.count("HashAggregate") == 4


def test_strategy_windows_and_summary_share_one_shuffle(spark, small_feed):
    text = plan_text(FeedBuild(spark, small_feed).summary)
    # dedup, resample, and one exchange for both windows and the summary aggregate
    assert exchanges(text) == 3
    assert text.count("Window [") == 2


def test_manifest_is_pruned_to_the_columns_landing_needs(spark, small_feed):
    text = plan_text(FeedBuild(spark, small_feed).landed)
    assert "ReadSchema: struct<file_name:string,header_line:string>" in text


def test_file_checks_read_only_their_columns(spark, small_feed):
    text = plan_text(jobs.check_file_headers(spark, small_feed))
    assert "ReadSchema: struct<file_name:string,header_line:string>" in text


def text_scans(text: str) -> int:
    """Scans of the delivered lines in a plan."""
    return len(re.findall(r"FileScan parquet \[[^\]]*\] .*?kline_rows", text))


def test_jobs_with_several_branches_land_the_text_at_most_once(spark, small_feed):
    from barstats.plans import pipeline
    for job in (jobs.quality_report, jobs.key_uniqueness_report, jobs.strategy_answers,
                jobs.bootstrap_hour_stability, jobs.deflated_sharpe_ratio, pipeline.scenario_answers):
        assert text_scans(plan_text(job(spark, small_feed))) <= 1, job.__name__
    # Without stored bars the report would land the text once per branch.
    assert text_scans(plan_text(jobs.build_quality_report(FeedBuild(spark, small_feed)))) > 1
