-- uses: checked_exercises, checked_pages
WITH outcomes AS (
    SELECT topic, arrived_at::DATE AS dt, coalesce(reason, 'ok') AS outcome, count(*) AS n_records
    FROM (
        SELECT 'qz_log' AS topic, arrived_at, reason FROM checked_exercises
        UNION ALL
        SELECT 'page_topic', arrived_at, reason FROM checked_pages
    )
    GROUP BY ALL
)
SELECT *, n_records / sum(n_records) OVER (PARTITION BY topic, dt) AS share FROM outcomes
