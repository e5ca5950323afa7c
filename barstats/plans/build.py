"""The layered build over one feed folder, as lazy DataFrames.

``FeedBuild`` wires the operators into the relations every job reads: landed lines,
second bars, hourly bars, daily trades, equity curve, drawdowns and the summary.  Nothing
runs until a job writes or collects a result, so Catalyst plans each job's whole chain
(pushing filters and column pruning down to the Parquet scans).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barstats.operators import bars as bar_ops
from barstats.operators import strategy as strategy_ops
from barstats.sources import feed, landing, tables

RAW_LAYER = "raw"
INTERMEDIATE_LAYER = "intermediate"
MARTS_LAYER = "marts"

# The period the feed covers: 2023-07-01 00:00 up to (not including) 2024-07-01 00:00.
FEED_PERIOD_START = "2023-07-01 00:00:00"
FEED_PERIOD_END = "2024-07-01 00:00:00"


@dataclass
class FeedBuild:
    """The relations of one feed folder for one fee and number of report decimals."""

    spark: SparkSession
    feed_dir: str
    fee_basis_points: int = 0
    report_decimals: int = 4
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return feed.read_table(self.spark, self.feed_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("kline_rows")

    @cached_property
    def files(self) -> DataFrame:
        return self.table("feed_files")

    @cached_property
    def pairs(self) -> DataFrame:
        return self.table("trading_pairs")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.table("strategy_scenarios")

    @cached_property
    def classified(self) -> DataFrame:
        return landing.classify_lines(self.lines, self.files)

    @cached_property
    def landed(self) -> DataFrame:
        if "landed" in self.overrides:
            return self.overrides["landed"]
        return landing.landed_rows(self.lines, self.files)

    @cached_property
    def rejected(self) -> DataFrame:
        return landing.rejected_lines(self.lines, self.files)

    @cached_property
    def seconds(self) -> DataFrame:
        if "seconds" in self.overrides:
            return self.overrides["seconds"]
        return bar_ops.second_bars(self.landed)

    @cached_property
    def bars(self) -> DataFrame:
        if "bars" in self.overrides:
            return self.overrides["bars"]
        return bar_ops.hourly_bars(self.seconds)

    @cached_property
    def trades(self) -> DataFrame:
        return strategy_ops.daily_trades(self.bars, self.fee_basis_points, self.report_decimals)

    @cached_property
    def curve(self) -> DataFrame:
        return strategy_ops.equity_curve(self.trades, self.report_decimals)

    @cached_property
    def drawdowns(self) -> DataFrame:
        return strategy_ops.equity_drawdown_curve(self.curve, self.report_decimals)

    @cached_property
    def summary(self) -> DataFrame:
        return strategy_ops.strategy_by_hour(self.trades, self.report_decimals)

    def with_stored_bars(self, store_seconds: bool = False) -> FeedBuild:
        """The same build reading hourly (and, if asked, second) bars stored once.

        A job that reads the bars along several branches (rule counts, key checks, scenario
        sweeps, bootstrap replicates) would otherwise land the delivered text once per
        branch: Spark reuses a shuffle only when the whole subplan below it is identical,
        and column pruning makes each branch's landing differ.  The bars are written to the
        session's checkpoint folder, so later steps start from stored rows and a lost
        executor recomputes from there, not from the text.
        """
        overrides = dict(self.overrides)
        if store_seconds:
            overrides["seconds"] = tables.cut_lineage(self.seconds)
            bars = bar_ops.hourly_bars(overrides["seconds"]) if "bars" not in overrides else overrides["bars"]
        else:
            bars = self.bars
        overrides["bars"] = tables.cut_lineage(bars)
        return replace(self, overrides=overrides)
