"""The jobs over the odd tables (nulls, repeats, repeated keys) against plain-Python recomputations.

The brute-force side reads the same Parquet tables with pandas and recomputes the results
with Python's ``decimal`` module, following the rules each job documents.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pandas as pd
import pytest

from barstats.plans import jobs
from barstats.sources.landing import EXPECTED_HEADER

DEC = re.compile(r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$")
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
Q18 = Decimal(1).scaleb(-18)


def _decimal(text):
    if text is None:
        return None, True
    if not DEC.match(text):
        return None, False
    with localcontext() as ctx:
        ctx.prec = 80
        value = Decimal(text.strip()).quantize(Q18, rounding=ROUND_HALF_UP)
    return value, abs(value) < Decimal(10) ** 20


def _time(text):
    if text is None:
        return None, True
    if not TIME.match(text):
        return None, False
    try:
        return datetime.fromisoformat(text.replace("T", " ")), True
    except ValueError:
        return None, False


def landed_prints(feed_dir):
    """Landed rows' print columns, following the landing rules."""
    lines = pd.read_parquet(os.path.join(feed_dir, "kline_rows.parquet"))
    files = pd.read_parquet(os.path.join(feed_dir, "feed_files.parquet"))
    ok = {f: h == EXPECTED_HEADER for f, h in zip(files.file_name, files.header_line)}
    out = []
    for row in lines.itertuples(index=False):
        if not ok.get(row.source_file, False):
            continue
        open_time, good = _time(row.open_time)
        if not good or not _time(row.close_time)[1]:
            continue
        values = {}
        bad = False
        for name in ("open", "high", "low", "close", "volume", "quote_asset_volume", "taker_buy_base_asset_volume",
                     "taker_buy_quote_asset_volume", "ignore"):
            value, good = _decimal(getattr(row, name))
            bad = bad or not good
            values[name] = value
        if bad:
            continue
        trades = row.number_of_trades
        if trades is not None:
            if not re.match(r"^[+-]?[0-9]+$", trades) or not -2**31 <= int(trades) < 2**31:
                continue
            trades = int(trades)
        out.append((row.symbol, open_time, values["open"], values["high"], values["low"], values["close"],
                    values["volume"], trades))
    return out


@pytest.fixture(scope="module")
def odd_prints(odd_feed):
    return landed_prints(odd_feed)


def q(value, places):
    return None if value is None else value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_second_bars_match(spark, odd_feed, odd_prints):
    expected = set()
    for symbol, t, o, h, l, c, v, n in set(odd_prints):
        text = "" if t is None else t.isoformat(sep=" ")
        if t is not None and t.microsecond:
            text = text.rstrip("0")
        key = hashlib.md5(f"{symbol}-{text}".encode()).hexdigest()
        expected.add((key, symbol, t, q(o, 8), q(h, 8), q(l, 8), q(c, 8), q(v, 8), n))
    got = jobs.second_bars(spark, odd_feed).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def brute_hourly(prints):
    groups = defaultdict(list)
    for p in set(prints):
        t = p[1]
        start = None if t is None else t.replace(minute=0, second=0, microsecond=0)
        groups[(p[0], start)].append(p)
    bars = {}
    for (symbol, start), rows in groups.items():
        timed = [r for r in rows if r[1] is not None]
        first = min(timed, key=lambda r: r[1]) if timed else None
        last = max(timed, key=lambda r: r[1]) if timed else None
        bars[(symbol, start)] = {
            "open_candidates": {q(r[2], 8) for r in timed if r[1] == first[1]} if first else {None},
            "close_candidates": {q(r[5], 8) for r in timed if r[1] == last[1]} if last else {None},
            "bar_high": max((q(r[3], 8) for r in rows if r[3] is not None), default=None),
            "bar_low": min((q(r[4], 8) for r in rows if r[4] is not None), default=None),
            "volume": sum((q(r[6], 8) for r in rows if r[6] is not None), Decimal(0))
            if any(r[6] is not None for r in rows) else None,
            "observed_seconds": len(rows),
            "trade_count": sum(r[7] for r in rows if r[7] is not None) if any(r[7] is not None for r in rows) else None,
            "has_open_boundary": None if start is None else first[1] == start,
            "has_close_boundary": None if start is None else last[1] == start + timedelta(seconds=3599),
        }
    return bars


def test_hourly_bars_match(spark, odd_feed, odd_prints):
    expected = brute_hourly(odd_prints)
    got = jobs.hourly_bars(spark, odd_feed).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected[(row.symbol, row.hour_start_at)]
        for name, value in want.items():
            if name.endswith("_candidates"):
                continue
            assert getattr(row, name) == value, (row.symbol, row.hour_start_at, name)
        # With tied times any tied row's open or close is right.
        assert row.bar_open in want["open_candidates"]
        assert row.bar_close in want["close_candidates"]
        if row.hour_start_at is not None:
            assert row.key == hashlib.md5(
                f"{row.symbol}-{row.hour_start_at.date().isoformat()}-{row.hour_start_at.hour}".encode()).hexdigest()


def test_trades_equity_and_summary_match_decimal_arithmetic(spark, odd_feed, odd_prints):
    spark_bars = {(r.symbol, r.hour_start_at): r for r in jobs.hourly_bars(spark, odd_feed).collect()}
    trades = defaultdict(list)
    for (symbol, start), bar in spark_bars.items():
        if start is None or not (bar.has_open_boundary and bar.has_close_boundary):
            continue
        if bar.bar_open is None or bar.bar_open <= 0:
            continue
        factor = None if bar.bar_close is None else q(bar.bar_close / bar.bar_open, 4)
        trades[(symbol, start.hour)].append((start.date(), factor))
    got_trades = {(r.symbol, r.trade_date, r.hour_of_day): r.growth_factor
                  for r in jobs.daily_trades(spark, odd_feed).collect()}
    want_trades = {(s, d, h): f for (s, h), rows in trades.items() for d, f in rows}
    assert got_trades == want_trades

    curve = {}
    for (symbol, hour), rows in trades.items():
        product = Decimal(1)
        for trade_date, factor in sorted(rows):
            with localcontext() as ctx:
                ctx.prec = 200
                product = product * (factor if factor is not None else 1)
            curve[(symbol, trade_date, hour)] = product
    for row in jobs.equity_curve(spark, odd_feed).collect():
        exact = curve[(row.symbol, row.trade_date, row.hour_of_day)]
        rounded = q(exact, 4)
        if rounded != row.cumulative_growth_factor:
            midpoint = (rounded + row.cumulative_growth_factor) / 2
            assert abs(exact - midpoint) <= Decimal("1e-9") * exact, (row, exact)

    answers = jobs.strategy_answers(spark, odd_feed).collect()
    summary = {(r.symbol, r.hour_of_day): r for r in jobs.strategy_by_hour(spark, odd_feed).collect()}
    assert {(s, h) for s, h in summary} == set(trades)
    for answer in answers:
        candidates = [r for (s, _), r in summary.items() if s == answer.symbol]
        metric = "total_compounded_return" if answer.question.startswith("Q1") else "maximum_drawdown"
        best = max(getattr(r, metric) for r in candidates if getattr(r, metric) is not None)
        winner = min(r.hour_of_day for r in candidates if getattr(r, metric) == best)
        assert (answer.hour_of_day, answer.headline_metric) == (winner, best)


def test_quantiles_lie_within_the_rank_error(spark, odd_feed):
    returns = defaultdict(list)
    for r in jobs.daily_trades(spark, odd_feed).collect():
        if r.daily_return is not None:
            returns[(r.symbol, r.hour_of_day)].append(r.daily_return)
    for row in jobs.daily_return_quantiles(spark, odd_feed).collect():
        values = sorted(returns[(row.symbol, row.hour_of_day)])
        n = len(values)
        assert row.returns == n
        for qv, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            low = max(1, math.floor((qv - 0.01) * n))
            high = min(n, math.ceil((qv + 0.01) * n))
            assert got in values[low - 1:high], (row, qv)


def test_sharpe_ratio_matches_python_statistics(spark, odd_feed):
    import statistics
    returns = defaultdict(list)
    for r in jobs.daily_trades(spark, odd_feed).collect():
        if r.daily_return is not None:
            returns[(r.symbol, r.hour_of_day)].append(float(r.daily_return))
    for row in jobs.risk_adjusted_ranking(spark, odd_feed).collect():
        values = returns[(row.symbol, row.hour_of_day)]
        assert len(values) >= 2
        mean, dev = statistics.fmean(values), statistics.stdev(values)
        assert row.mean_daily_return == pytest.approx(mean)
        if dev == 0:
            assert row.sharpe_ratio is None
        else:
            assert row.sharpe_ratio == pytest.approx(mean / dev)
