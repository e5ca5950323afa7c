"""Data-quality rules for every relation, and the report that evaluates them all.

Each rule is a predicate that returns offending rows; no row means a pass.  A comparison
with a NULL operand is not a violation (missing values are the business of the not-NULL
rules).  The report evaluates all row rules of a relation in one aggregate (one scan of
the relation) and each uniqueness rule as a grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"

TRUST_TOLERANCE = "0.000001"


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column  # TRUE on a violating row; NULL and FALSE are passes
    severity: str = ERROR


def _violated(predicate: Column) -> Column:
    """A rule holds unless its predicate is FALSE; NULL is not a violation."""
    return F.coalesce(~predicate, F.lit(False))


def not_null_rules(columns: Sequence[str]) -> list[Rule]:
    return [Rule(f"not_null:{name}", F.col(name).isNull()) for name in columns]


def violations(df: DataFrame, rules: Sequence[Rule], identity: Sequence[str],
               rule_column: str = "rule") -> DataFrame:
    """One row per row of ``df`` and rule it breaks, identified by ``identity`` columns."""
    names = F.array(*[F.when(rule.broken, F.lit(rule.name)) for rule in rules])
    return df.select(*identity, F.explode(F.array_compact(names)).alias(rule_column))


# second bars -------------------------------------------------------------------------

SECOND_BAR_IDENTITY = ("key", "symbol", "event_at")
SECOND_BAR_COLUMNS = ("key", "symbol", "event_at", "open", "high", "low", "close", "volume",
                      "number_of_trades")


def second_bar_value_rules() -> list[Rule]:
    rules = [Rule(f"{name}_positive", _violated(F.col(name) > 0)) for name in ("open", "high", "low", "close")]
    rules.append(Rule("volume_non_negative", _violated(F.col("volume") >= 0)))
    return rules


def ohlc_rules() -> list[Rule]:
    top = F.greatest("open", "close")
    bottom = F.least("open", "close")
    return [
        Rule("high_not_below_low", _violated(F.col("high") >= F.col("low"))),
        Rule("high_not_below_open_close", _violated(F.col("high") >= top)),
        Rule("low_not_above_open_close", _violated(F.col("low") <= bottom)),
    ]


def trade_count_rule() -> Rule:
    count = F.col("number_of_trades")
    return Rule("trade_count_range", _violated(count.between(0, 100000)), WARN)


def second_bar_null_violations(seconds: DataFrame) -> DataFrame:
    return violations(seconds, not_null_rules(SECOND_BAR_COLUMNS), SECOND_BAR_IDENTITY, "column_name") \
        .withColumn("column_name", F.regexp_replace("column_name", "^not_null:", ""))


def second_bar_value_violations(seconds: DataFrame) -> DataFrame:
    return violations(seconds, second_bar_value_rules(), SECOND_BAR_IDENTITY)


def ohlc_violations(seconds: DataFrame) -> DataFrame:
    return violations(seconds, ohlc_rules(), SECOND_BAR_IDENTITY)


def trade_count_range_warnings(seconds: DataFrame) -> DataFrame:
    return seconds.filter(trade_count_rule().broken).select(*SECOND_BAR_IDENTITY, "number_of_trades")


# landed lines -------------------------------------------------------------------------

def _ratio_outside(volume: Column, quote: Column, low: Column, high: Column, tolerance: Column) -> Column:
    ratio = F.try_divide(quote, volume)
    return (ratio < low * (1 - tolerance)) | (ratio > high * (1 + tolerance))


def source_trust_flags() -> dict[str, Column]:
    """The four trust checks of a landed line; a flag with a NULL operand is false.

    The quote-to-base ratio is compared in ``decimal(24,10)`` (14 places after the
    division); values that this type does not hold exactly are compared as doubles.
    """
    operands = ("volume", "quote_asset_volume", "low", "high")
    narrow = [F.col(name).try_cast("decimal(24,10)") for name in operands]
    held = reduce(and_, [short == F.col(name) for short, name in zip(narrow, operands, strict=True)])
    exact = F.when(held, _ratio_outside(*narrow, F.lit(TRUST_TOLERANCE).cast("decimal(7,6)")))
    wide = [F.col(name).cast("double") for name in operands]
    approximate = _ratio_outside(*wide, F.lit(float(TRUST_TOLERANCE)))
    flags = {
        "taker_base_over_volume": F.col("taker_buy_base_asset_volume") > F.col("volume"),
        "taker_quote_over_quote": F.col("taker_buy_quote_asset_volume") > F.col("quote_asset_volume"),
        "close_not_after_open": F.col("close_time") <= F.col("open_time"),
        "ratio_outside_range": (F.col("volume") > 0) & F.col("low").isNotNull() & F.col("high").isNotNull()
        & F.coalesce(exact, approximate),
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}


def source_trust_warnings(landed: DataFrame) -> DataFrame:
    flags = source_trust_flags()
    return landed.select("symbol", "source_file", "open_time",
                         *[flag.alias(name) for name, flag in flags.items()]) \
        .filter(F.col("taker_base_over_volume") | F.col("taker_quote_over_quote")
                | F.col("close_not_after_open") | F.col("ratio_outside_range"))


def precision_violations(landed: DataFrame, max_scale: int = 8) -> DataFrame:
    return landed.filter(F.col("source_scale") > max_scale) \
        .select("symbol", "source_file", "open_time", "source_scale")


def landed_rules(max_scale: int = 8) -> list[Rule]:
    flags = list(source_trust_flags().values())
    any_flag = flags[0]
    for flag in flags[1:]:
        any_flag = any_flag | flag
    return [
        Rule("source_trust", any_flag, WARN),
        Rule("precision", F.coalesce(F.col("source_scale") > max_scale, F.lit(False))),
    ]


# hourly fact and strategy summary -------------------------------------------------------

HOURLY_COLUMNS = (
    "key", "symbol", "trade_date", "hour_of_day", "hour_start_at", "bar_open", "bar_high",
    "bar_low", "bar_close", "volume", "first_observed_second_at", "last_observed_second_at",
    "observed_seconds", "trade_count", "has_open_boundary", "has_close_boundary",
)
SUMMARY_COLUMNS = (
    "symbol", "hour_of_day", "total_compounded_return", "average_daily_return",
    "daily_return_standard_deviation", "maximum_drawdown", "maximum_loss_from_start",
    "worst_single_day_return", "trading_days", "first_trade_date", "last_trade_date",
)


def hour_range_rule() -> Rule:
    return Rule("hour_in_range", _violated(F.col("hour_of_day").between(0, 23)))


def hourly_fact_rules() -> list[Rule]:
    return [
        *not_null_rules(HOURLY_COLUMNS),
        hour_range_rule(),
        *[Rule(f"{name}_positive", _violated(F.col(name) > 0))
          for name in ("bar_open", "bar_high", "bar_low", "bar_close")],
    ]


def summary_rules() -> list[Rule]:
    return [
        *not_null_rules(SUMMARY_COLUMNS),
        hour_range_rule(),
        Rule("drawdown_not_positive", _violated(F.col("maximum_drawdown") <= 0)),
        Rule("loss_not_negative", _violated(F.col("maximum_loss_from_start") >= 0)),
        Rule("trading_days_positive", _violated(F.col("trading_days") > 0)),
    ]


def hourly_fact_rule_violations(bars: DataFrame) -> DataFrame:
    return violations(bars, hourly_fact_rules(), ("symbol", "trade_date", "hour_of_day"))


def strategy_summary_rule_violations(summary: DataFrame) -> DataFrame:
    return violations(summary, summary_rules(), ("symbol", "hour_of_day"))


# uniqueness ---------------------------------------------------------------------------

def summary_key(summary: DataFrame) -> DataFrame:
    """The strategy summary keyed as ``SYMBOL-H``."""
    return summary.withColumn("key", F.concat_ws("-", F.col("symbol"), F.col("hour_of_day").cast("string")))


def repeated_keys(df: DataFrame, relation: str, column: str = "key") -> DataFrame:
    """Non-NULL key values held by more than one row."""
    return df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")) \
        .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1) \
        .select(F.lit(relation).alias("relation"), "key_value", "occurrences")


def key_uniqueness_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of each named relation, all in one result."""
    result = None
    for relation, df in relations.items():
        part = repeated_keys(df, relation)
        result = part if result is None else result.unionByName(part)
    return result


# the report ---------------------------------------------------------------------------

def rule_counts(df: DataFrame, relation: str, rules: Sequence[Rule]) -> DataFrame:
    """Failure count of every row rule of a relation from one aggregate over it."""
    counts = df.agg(*[F.count_if(rule.broken).alias(f"r{i}") for i, rule in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.severity).alias("severity"),
                 F.col(f"r{i}").alias("failures"))
        for i, rule in enumerate(rules)
    ])
    return counts.select(F.explode(entries).alias("e")) \
        .select(F.lit(relation).alias("relation"), "e.rule", "e.severity", "e.failures")


def uniqueness_count(df: DataFrame, relation: str) -> DataFrame:
    repeated = df.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return repeated.agg(F.count_if(F.col("n") > 1).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit("unique:key").alias("rule"),
        F.lit(ERROR).alias("severity"), "failures")


def with_status(report: DataFrame) -> DataFrame:
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == WARN, "warn").otherwise("fail")
    return report.select("relation", "rule", "severity", F.col("failures").cast("bigint"),
                         status.alias("status"))


def quality_report(landed: DataFrame, seconds: DataFrame, bars: DataFrame, trades: DataFrame,
                   curve: DataFrame, summary: DataFrame) -> DataFrame:
    """Every rule with its failures, severity and status (pass, warn or fail)."""
    parts = [
        rule_counts(landed, "landed", landed_rules()),
        rule_counts(seconds, "second_bars",
                    [*not_null_rules(SECOND_BAR_COLUMNS), *second_bar_value_rules(), *ohlc_rules(),
                     trade_count_rule()]),
        uniqueness_count(seconds, "second_bars"),
        uniqueness_count(bars, "hourly_bars"),
        rule_counts(bars, "hourly_fact", hourly_fact_rules()),
        uniqueness_count(bars, "hourly_fact"),
        uniqueness_count(trades, "daily_trades"),
        uniqueness_count(curve, "equity_curve"),
        rule_counts(summary, "strategy_by_hour", summary_rules()),
        uniqueness_count(summary_key(summary), "strategy_by_hour"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return with_status(report)


def failed_error_rules(report: DataFrame) -> DataFrame:
    return report.filter(F.col("status") == "fail")
