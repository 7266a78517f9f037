-- uses: located_views
WITH quarters AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS own, province,
        unnest([0, 15, 30, 45]) AS back
    FROM located_views
), counts AS (
    SELECT own - to_minutes(back) AS window_start, province, count(*) AS num
    FROM quarters
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY num DESC, province)::INTEGER AS place,
    province, num
FROM counts
QUALIFY place <= 3
