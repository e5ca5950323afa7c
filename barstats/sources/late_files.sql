-- Files received more than 24 hours after the end of their period, with the delay in whole seconds.
SELECT file_name,
       symbol,
       period_end,
       received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(period_end)) / 1000000) AS BIGINT) AS delay_seconds
FROM feed_files
WHERE received_at > period_end + INTERVAL 24 HOUR
