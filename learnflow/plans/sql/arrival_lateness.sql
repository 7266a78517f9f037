-- uses: dated_attempts
WITH delays AS (
    SELECT arrived_at::DATE AS dt,
        date_diff('second', answered_at, date_trunc('second', arrived_at)) AS delay
    FROM dated_attempts
), ranked AS (
    SELECT *, 100 * count(delay) OVER (PARTITION BY dt ORDER BY delay) AS reached,
        count(delay) OVER (PARTITION BY dt) AS total
    FROM delays
)
SELECT dt, count(delay) AS n_timed, count(*) - count(delay) AS n_untimed,
    count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 3600) AS n_over_hour,
    min(delay) FILTER (reached >= 50 * total) AS p50_s,
    min(delay) FILTER (reached >= 95 * total) AS p95_s,
    min(delay) FILTER (reached >= 99 * total) AS p99_s,
    max(delay) AS max_s
FROM ranked
GROUP BY dt
