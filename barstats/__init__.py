"""PySpark library for one-second price bars and the hour-of-day trading strategy.

The library lands a delivered kline feed, removes repeated prints, resamples seconds
into hourly bars, simulates a buy-at-the-first-second / sell-at-the-last-second trade
for each hour of the day, compounds the trades into equity curves and reports return
and risk per trading pair and hour.  Every step is a ``DataFrame -> DataFrame``
function built from Spark built-ins, so Catalyst plans the whole chain.

Subpackages:

* ``functions``  column-level helpers (decimal text, timestamps, keys, rounding)
* ``sources``    reading the feed tables, landing, manifests and file checks
* ``operators``  bars, strategy, reports, statistics and data-quality rules
* ``plans``      whole jobs: one function per published query, plus the full build
* ``streaming``  incremental landing and streaming versions of the builds
"""

from barstats.operators.bars import hourly_bars, second_bars
from barstats.operators.reports import strategy_answers
from barstats.operators.strategy import daily_trades, equity_curve, strategy_by_hour

__all__ = [
    "daily_trades",
    "equity_curve",
    "hourly_bars",
    "second_bars",
    "strategy_answers",
    "strategy_by_hour",
]
