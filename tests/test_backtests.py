"""Backtests, open positions and gaps against plain recomputation over a made-up feed with conflicting and missing prints."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from barstats.operators import backtests, bars, currencies, gaps, open_positions, reports, strategy
from helpers import D

PLACES = Decimal("0.0001")
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def made_up_seconds() -> list[tuple]:
    """Prints of two pairs over four months: hours of 3 to 30 seconds, often with both boundary seconds."""
    rng = random.Random(11)
    rows = []
    for symbol, months in (("AAAUSDQ", (1, 2, 4, 5)), ("BBBEURQ", (1, 3))):
        price = 100.0
        for month in months:
            for day in rng.sample(range(1, 29), 12):
                for hour in rng.sample(range(6), 4):
                    start = datetime(2024, month, day, hour)
                    seconds = sorted(rng.sample(range(1, 3599), rng.randint(1, 28)))
                    seconds = [0] * (rng.random() < 0.9) + seconds + [3599] * (rng.random() < 0.9)
                    for second in seconds:
                        price *= 1 + rng.uniform(-0.006, 0.006)
                        for _ in range(1 + (0 < second < 3599 and rng.random() < 0.1)):
                            close = rng.choice([None, "0"]) if 0 < second < 3599 and rng.random() < 0.05 else f"{price * rng.uniform(0.998, 1.002):.4f}"
                            rows.append((symbol, start + timedelta(seconds=second), D(f"{price:.4f}"), None, None,
                                         None if close is None else D(close), D(1), 1))
    return [*rows, ("AAAUSDQ", None, D(1), None, None, D(1), D(1), 1)]


@pytest.fixture(scope="module")
def prints():
    return made_up_seconds()


@pytest.fixture(scope="module")
def seconds(spark, prints):
    return spark.createDataFrame(prints, "symbol string, event_at timestamp_ntz, open decimal(18,8), high decimal(18,8), "
                                 "low decimal(18,8), close decimal(18,8), volume decimal(28,8), number_of_trades int").repartition(3)


@pytest.fixture(scope="module")
def hours(seconds):
    return bars.hourly_bars(seconds).checkpoint()


@pytest.fixture(scope="module")
def trades(hours):
    return strategy.daily_trades(hours).checkpoint()


@pytest.fixture(scope="module")
def series(trades) -> dict[tuple[str, int], list]:
    """The trades of each pair and hour by date."""
    found = defaultdict(list)
    for row in trades.orderBy("trade_date").collect():
        found[row.symbol, row.hour_of_day].append(row)
    return found


def close_to(found: Decimal | None, expected: float | None) -> bool:
    """Equal after rounding to 4 places; either neighbour of a midpoint is right."""
    if found is None or expected is None:
        return found is expected
    return abs(float(found) - expected) <= 0.00005 + 1e-9


def drawdown(values: list[float]) -> float | None:
    peak, worst = -math.inf, None
    for value in values:
        peak = max(peak, value)
        worst = min(worst or 0.0, value / peak - 1)
    return worst


def priced(prints: list[tuple], symbol: str, start: datetime) -> dict[datetime, list[Decimal]]:
    found = defaultdict(list)
    for own, at, _, _, _, close, *_ in prints:
        if own == symbol and at and start <= at < start + HOUR and close:
            found[at].append(close)
    return dict(sorted(found.items()))


def start_of(trade) -> datetime:
    return datetime(trade.trade_date.year, trade.trade_date.month, trade.trade_date.day, trade.hour_of_day)


def test_open_position_drawdown(seconds, prints, series):
    found = {(r.symbol, r.hour_of_day): r for r in open_positions.open_position_drawdown(seconds).collect()}
    assert found.keys() == series.keys()
    for key, own in series.items():
        equity, peak, worst, n = 1.0, -math.inf, None, 0
        for trade in own:
            for closes in priced(prints, key[0], start_of(trade)).values():
                values = [equity * float(c) / float(trade.entry_price) for c in closes]
                peak, n = max(peak, *values), n + len(values)
                worst = min(worst or 0.0, min(values) / peak - 1)
            equity *= float(trade.growth_factor)
        assert close_to(found[key].open_drawdown, worst), key
        assert found[key].priced_rows == n
    for symbol in {s for s, _ in found}:
        ranked = sorted((r for r in found.values() if r.symbol == symbol), key=lambda r: (-r.open_drawdown, r.hour_of_day))
        assert [r.position for r in ranked] == [*range(1, len(ranked) + 1)]


def test_sale_drawdown_is_that_of_the_strategy(seconds, trades):
    found = {tuple(r) for r in open_positions.open_position_drawdown(seconds).select("symbol", "hour_of_day", "sale_drawdown").collect()}
    assert found == {tuple(r) for r in strategy.strategy_by_hour(trades).select("symbol", "hour_of_day", "maximum_drawdown").collect()}


def test_stop_loss(spark, seconds, prints, series):
    rows = open_positions.stop_loss_backtest(seconds, (25, 100)).collect()
    found = {(r.limit_basis_points, r.symbol, r.hour_of_day): r for r in rows}
    assert len(rows) == 2 * len(series)
    for (limit, symbol, hour), row in found.items():
        stopped, equity, plain = 0, Decimal(1), Decimal(1)
        for trade in series[symbol, hour]:
            under = trade.entry_price * (10_000 - limit) / 10_000
            hit = next((min(c) for c in priced(prints, symbol, start_of(trade)).values() if min(c) <= under), None)
            stopped += hit is not None
            equity *= ((hit or trade.exit_price) / trade.entry_price).quantize(PLACES, ROUND_HALF_UP)
            plain *= trade.growth_factor
        assert row.stopped_days == stopped
        assert close_to(row.total_compounded_return, float(equity) - 1)
        assert close_to(row.return_without_limit, float(plain) - 1)
    assert sum(r.stopped_days for r in rows if r.limit_basis_points == 25) > sum(r.stopped_days for r in rows if r.limit_basis_points == 100) > 0


def test_walk_forward_equals_the_answers_known_each_month(trades):
    found = {(r.symbol, r.month): r for r in backtests.walk_forward_backtest(trades).collect()}
    months = {symbol: sorted({r.trade_date.replace(day=1) for r in trades.collect() if r.symbol == symbol}) for symbol in ("AAAUSDQ", "BBBEURQ")}
    assert {s: sorted(m for k, m in found if k == s) for s in months} == {
        s: [own[0].replace(month=n) for n in range(own[0].month + 1, own[-1].month + 1)] for s, own in months.items()}
    total = defaultdict(lambda: 1.0)
    for (symbol, month), row in sorted(found.items()):
        past = trades.filter((trades.symbol == symbol) & (trades.trade_date < month))
        (best,) = reports.strategy_answers(strategy.strategy_by_hour(past)).filter(f"question = '{reports.Q1}'").collect()
        assert (row.chosen_hour, row.past_return) == (best.hour_of_day, best.headline_metric)
        own = [float(t.growth_factor) for t in trades.collect() if t.symbol == symbol and t.hour_of_day == row.chosen_hour
               and t.trade_date.replace(day=1) == month]
        total[symbol] *= math.prod(own)
        assert row.trading_days == len(own)
        assert close_to(row.month_return, math.prod(own) - 1)
        assert close_to(row.cumulative_return, total[symbol] - 1)


def test_later_trades_never_change_an_earlier_choice(spark, trades):
    columns = ("symbol", "month", "chosen_hour", "past_return")
    before = {tuple(r) for r in backtests.walk_forward_backtest(trades).select(*columns).collect()}
    changed = trades.withColumn("growth_factor", _raised_from(trades, "2024-04-01"))
    after = {tuple(r) for r in backtests.walk_forward_backtest(changed).select(*columns).collect()}
    assert {r for r in before if r[1].month <= 4} == {r for r in after if r[1].month <= 4}
    assert before != after


def _raised_from(trades, day: str):
    from pyspark.sql import functions as F
    return F.when((F.col("trade_date") >= day) & (F.col("hour_of_day") == 5), F.lit(3)).otherwise(F.col("growth_factor")).cast("decimal(18,4)")


def test_portfolio(spark, trades):
    pairs = spark.createDataFrame([("AAAUSDQ", "USDQ"), ("BBBEURQ", "USDQ")], "symbol string, quote_asset string")
    choices = backtests.walk_forward_backtest(trades)
    chosen = {(r.symbol, r.month): r.chosen_hour for r in choices.collect()}
    days = defaultdict(list)
    for t in trades.collect():
        if chosen.get((t.symbol, t.trade_date.replace(day=1))) == t.hour_of_day:
            days[t.trade_date].append(float(t.growth_factor))
    rows = backtests.portfolio_backtest(trades, choices, pairs).orderBy("trade_date").collect()
    assert [r.trade_date for r in rows] == sorted(days)
    equity, curve = 1.0, []
    for row in rows:
        factor = sum(days[row.trade_date]) / len(days[row.trade_date])
        equity *= factor
        curve.append(equity)
        assert row.trades == len(days[row.trade_date])
        assert close_to(row.day_return, factor - 1)
        assert close_to(row.cumulative_return, equity - 1)
        assert close_to(row.drawdown, equity / max(curve) - 1)
    assert backtests.portfolio_backtest(trades, choices, pairs.limit(0)).count() == 0


def test_holding_windows(hours, trades):
    rows = backtests.holding_window_search(hours).collect()
    found = {(r.symbol, r.entry_hour, r.exit_hour): r for r in rows}
    own = defaultdict(dict)
    for bar in hours.collect():
        own[bar.symbol, bar.trade_date][bar.hour_of_day] = bar
    factors = defaultdict(list)
    for (symbol, day), of_day in sorted(own.items(), key=str):
        for i, entry in of_day.items():
            for j, exit_ in of_day.items():
                if day and i <= j and entry.has_open_boundary and entry.bar_open > 0 and exit_.has_close_boundary:
                    factors[symbol, i, j].append((exit_.bar_close / entry.bar_open).quantize(PLACES, ROUND_HALF_UP))
    assert found.keys() == factors.keys()
    for key, values in factors.items():
        assert close_to(found[key].total_compounded_return, float(math.prod(values)) - 1)
        assert found[key].trading_days == len(values)
    same = {(r.symbol, r.entry_hour, r.total_compounded_return, r.maximum_drawdown, r.trading_days) for r in rows if r.entry_hour == r.exit_hour}
    assert same == {(r.symbol, r.hour_of_day, r.total_compounded_return, r.maximum_drawdown, r.trading_days)
                    for r in strategy.strategy_by_hour(trades).collect()}
    ranked = sorted((r for r in rows if r.symbol == "AAAUSDQ"), key=lambda r: (-r.total_compounded_return, r.entry_hour, r.exit_hour))
    assert [r.position for r in ranked] == [*range(1, len(ranked) + 1)]


def test_buy_and_hold(hours, trades, series):
    prices = sorted((b.symbol, b.hour_start_at, float(b.bar_close)) for b in hours.collect() if b.hour_start_at and b.bar_close)
    for row in backtests.buy_and_hold_comparison(hours, trades).collect():
        first, last = series[row.symbol, row.hour_of_day][0], series[row.symbol, row.hour_of_day][-1]
        assert close_to(row.hold_return, float(last.exit_price / first.entry_price) - 1)
        held = [price for symbol, at, price in prices if symbol == row.symbol and start_of(first) <= at <= start_of(last)]
        assert close_to(row.hold_drawdown, drawdown(held))
        assert row.beats_holding == (row.total_compounded_return > row.hold_return)


def test_one_currency_for_all_pairs(spark, seconds, prints, trades):
    # BBBEURQ is restated by the prices of AAAUSDQ; the third pair has no trades, the fourth no rate
    pairs = spark.createDataFrame([("AAAUSDQ", "EURQ", "USDQ"), ("ZZZUSDQ", "EURQ", "USDQ"), ("BBBEURQ", "BBB", "EURQ"), ("CCCXXXQ", "CCC", "XXXQ")],
                                  "symbol string, base_asset string, quote_asset string")
    rates = sorted((p[1], p[5]) for p in prints if p[0] == "AAAUSDQ" and p[1] and p[5])
    factors, ages = defaultdict(list), defaultdict(int)
    for t in sorted(trades.collect(), key=lambda t: t.trade_date):
        key, factor = (t.symbol, t.hour_of_day), t.growth_factor
        if t.symbol == "BBBEURQ":
            ends = (start_of(t), start_of(t) + timedelta(seconds=3599))
            used = [max((r for r in rates if r[0] <= end), default=None) for end in ends]
            if None in used:
                continue
            factor = (t.exit_price * used[1][1] / (t.entry_price * used[0][1])).quantize(PLACES, ROUND_HALF_UP)
            ages[key] = max(ages[key], *(int((end - at).total_seconds()) for end, (at, _) in zip(ends, used, strict=True)))
        factors[key].append(factor)
    rows = currencies.common_currency_ranking(trades, seconds, pairs, "USDQ").collect()
    assert {(r.symbol, r.hour_of_day): r.trading_days for r in rows} == {key: len(own) for key, own in factors.items()}
    for r in rows:
        assert close_to(r.total_compounded_return, float(math.prod(factors[r.symbol, r.hour_of_day])) - 1)
        assert r.oldest_rate_seconds == ages[r.symbol, r.hour_of_day]
    assert max(ages.values()) > 3600
    ranked = sorted(rows, key=lambda r: (-r.total_compounded_return, r.symbol, r.hour_of_day))
    assert [r.position for r in ranked] == [*range(1, len(rows) + 1)]
    assert [r.symbol for r in currencies.symbols_without_rate(pairs, "USDQ").collect()] == ["CCCXXXQ"]


@pytest.mark.parametrize("run", [open_positions.open_position_drawdown, open_positions.stop_loss_backtest])
def test_a_total_loss_cannot_be_compounded(spark, run):
    start = datetime(2024, 1, 1, 5)
    rows = [("S", start, D(1), D(1), D(1), D(1), D(1), 1), ("S", start + timedelta(seconds=3599), D(1), D(1), D(0), D(0), D(1), 1)]
    crash = spark.createDataFrame(rows, "symbol string, event_at timestamp_ntz, open decimal(18,8), high decimal(18,8), low decimal(18,8), "
                                  "close decimal(18,8), volume decimal(28,8), number_of_trades int")
    with pytest.raises(Exception, match="at or below zero"):
        run(crash).collect()


def test_gapless_hours(hours):
    found = sorted(map(tuple, gaps.gapless_hourly_bars(hours).collect()))
    kept = {(b.symbol, b.hour_start_at): b for b in hours.collect() if b.hour_start_at}
    expected = []
    for symbol in ("AAAUSDQ", "BBBEURQ"):
        own = sorted(at for s, at in kept if s == symbol)
        at, close = own[0], None
        while at <= own[-1]:
            if bar := kept.get((symbol, at)):
                expected.append((symbol, at, bar.bar_open, bar.bar_high, bar.bar_low, bar.bar_close, bar.volume, bar.trade_count,
                                 bar.observed_seconds, False))
                close = close if bar.bar_close is None else bar.bar_close
            else:
                expected.append((symbol, at, close, close, close, close, D(0), 0, 0, True))
            at += HOUR
    assert found == expected


def test_outages(seconds, prints):
    at = sorted({p[1] for p in prints if p[1]})
    expected = set()
    for last, following in zip(at, at[1:], strict=False):
        if following - last > timedelta(minutes=15):
            active = {p[0] for p in prints if p[1] and last - DAY < p[1] <= last}
            expected.add((last, following, int((following - last).total_seconds()), len(active)))
    rows = gaps.feed_outages(seconds).collect()
    assert {tuple(r) for r in rows} == expected
    assert len(rows) == len(expected)
