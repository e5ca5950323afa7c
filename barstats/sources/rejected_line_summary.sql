-- Rejected lines per delivered file and reason, with the file's pair.
SELECT source_file, reason, min(symbol) AS symbol, count(*) AS lines
FROM rejected_lines
GROUP BY source_file, reason
