-- Lines whose open time is NULL or does not start with a date, one blank and a time.
SELECT symbol, source_file, open_time
FROM kline_rows
WHERE open_time IS NULL
   OR NOT regexp_matches(open_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
