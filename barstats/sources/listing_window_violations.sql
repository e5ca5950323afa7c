-- Landed lines with an open time whose pair is unknown, not yet listed, or already delisted that day.
SELECT symbol, source_file, open_time, reason
FROM (
  SELECT l.symbol,
         l.source_file,
         l.open_time,
         CASE
           WHEN p.symbol IS NULL THEN 'unknown_symbol'
           WHEN CAST(l.open_time AS DATE) < p.listed_on THEN 'before_listing'
           WHEN p.delisted_on IS NOT NULL AND CAST(l.open_time AS DATE) >= p.delisted_on THEN 'after_delisting'
         END AS reason
  FROM landed_rows AS l
  LEFT JOIN trading_pairs AS p ON p.symbol = l.symbol
  WHERE l.open_time IS NOT NULL
)
WHERE reason IS NOT NULL
