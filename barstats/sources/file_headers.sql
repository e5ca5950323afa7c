-- Each delivered file's header, verbatim, and whether it is exactly the expected one.
SELECT file_name,
       header_line AS found,
       coalesce(header_line = 'Open Time,Open,High,Low,Close,Volume,Close Time,Quote Asset Volume,Number of Trades,Taker Buy Base Asset Volume,Taker Buy Quote Asset Volume,Ignore', false) AS ok
FROM feed_files
