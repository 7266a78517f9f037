-- uses: timed_attempts
WITH marked AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY userid ORDER BY dt) > 1 AS opens
    FROM (SELECT DISTINCT userid, answered_at::DATE AS dt FROM timed_attempts)
), streaks AS (
    SELECT userid, streak, count(*) AS length, min(dt) AS first_day, max(dt) AS final_day
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY dt) AS streak
        FROM marked
    )
    GROUP BY ALL
)
SELECT userid, sum(length)::BIGINT AS n_days, count(*) AS n_streaks, max(length) AS longest_days,
    first(first_day ORDER BY length DESC, first_day) AS longest_start, max(final_day) AS last_day
FROM streaks
GROUP BY ALL
