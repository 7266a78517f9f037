-- uses: attempts, page_views, plays
WITH answered AS (
    SELECT userid, arrived_at::DATE AS dt, count(*) AS tried, count(*) FILTER (is_correct) AS solved
    FROM attempts
    GROUP BY ALL
), browsed AS (
    SELECT userid, arrived_at::DATE AS dt, count(*) AS seen
    FROM page_views
    WHERE userid IS NOT NULL
    GROUP BY ALL
), watched AS (
    SELECT userid, epoch_ms(ts)::DATE AS dt, count(*) AS played, sum(te - ts)::BIGINT AS millis
    FROM plays
    GROUP BY ALL
)
SELECT userid, dt, coalesce(tried, 0) AS n_attempts, coalesce(solved, 0) AS n_correct,
    coalesce(seen, 0) AS n_views, coalesce(played, 0) AS n_plays, coalesce(millis, 0) AS play_ms
FROM answered FULL JOIN browsed USING (userid, dt) FULL JOIN watched USING (userid, dt)
