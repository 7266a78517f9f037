-- uses: device_sessions
SELECT entry_page_id, count(*) AS n_sessions, count(*) FILTER (n_jumps = 1) AS n_bounces,
    count(*) FILTER (converted) AS n_converted, avg(n_jumps) AS mean_jumps,
    avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM device_sessions
GROUP BY ALL
