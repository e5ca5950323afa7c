"""DataFrame operators: bars, strategy, reports, statistics and data-quality rules."""
