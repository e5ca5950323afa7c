"""The landing jobs against plain SQL statements of the same rules, run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from barstats.plans import jobs, pipeline

FEED_TABLES = ("kline_rows", "feed_files", "trading_pairs", "strategy_scenarios")


def duckdb_rows(feed_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in FEED_TABLES:
        path = os.path.join(feed_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_scenario_rules_on_made_up_parameter_sets(spark):
    from datetime import date

    from barstats.sources.feed import STRATEGY_SCENARIOS, TRADING_PAIRS
    # Parameter sets made up for the test: most break one rule, some several, two break none.
    scenarios = [
        (1, "ok", 10, 4, None, "maximum_drawdown", None),
        (2, "edges", 100, 2, date(2024, 1, 1), "worst_single_day_return", "AAAUSDT"),
        (3, "fee high", 101, 4, None, "maximum_drawdown", "AAAUSDT"),
        (4, "everything", -1, 1, None, "Maximum_Drawdown", "ZZZUSDT"),
        (5, "nulls", None, None, None, None, None),
        (6, "blanks", 0, 9, None, " maximum_loss_from_start", "AAAUSDT "),
    ]
    pairs = [("AAAUSDT", "AAA", "USDT", "TRADING", 8, 8, date(2023, 1, 1), None)]
    scenario_df = spark.createDataFrame(scenarios, STRATEGY_SCENARIOS)
    pair_df = spark.createDataFrame(pairs, TRADING_PAIRS)
    got = ordered(pipeline.scenario_rule_checks(scenario_df, pair_df).collect())
    con = duckdb.connect()
    con.register("strategy_scenarios", scenario_df.toArrow())
    con.register("trading_pairs", pair_df.toArrow())
    expected = ordered(con.execute(pipeline.SCENARIO_RULE_CHECKS_SQL).fetchall())
    assert got == expected
    assert got == ordered([
        (3, "fee_range"),
        (4, "fee_range"), (4, "decimals_range"), (4, "loss_metric_known"), (4, "symbol_known"),
        (5, "fee_range"), (5, "decimals_range"), (5, "loss_metric_known"),
        (6, "decimals_range"), (6, "loss_metric_known"), (6, "symbol_known"),
    ])
