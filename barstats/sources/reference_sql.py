"""Plain SQL statements of the landing and file checks, for cross-checking the Spark jobs.

Each ``.sql`` file beside this module states one result over the delivered tables
``kline_rows``, ``feed_files`` and ``trading_pairs`` (registered as views under those names).  Some build on
others (``rejected_lines`` on ``classified_lines``); :func:`statement` inlines those as
common table expressions so each statement runs on its own in any SQL engine that has
``regexp_full_match``, ``try_cast`` and list lambdas (DuckDB does).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# What each statement reads besides the delivered tables, in the order they must be defined.
DEPENDS_ON = {
    "classified_lines": (),
    "landed_rows": ("classified_lines",),
    "rejected_lines": ("classified_lines",),
    "rejected_line_summary": ("classified_lines", "rejected_lines"),
    "loaded_row_count": ("classified_lines", "landed_rows", "rejected_lines"),
    "file_headers": (),
    "open_time_format": (),
    "late_files": (),
    "listing_window_violations": ("classified_lines", "landed_rows"),
}


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def statement(name: str) -> str:
    """The named statement with everything it builds on inlined as CTEs."""
    parts = [f"{dep} AS (\n{_body(dep)}\n)" for dep in DEPENDS_ON[name]]
    prefix = ("WITH " + ",\n".join(parts) + "\n") if parts else ""
    return prefix + _body(name)
