-- uses: plays
WITH steps AS (
    SELECT userid, cwareid, videoid, mark, sum(step) AS step, max(te) AS te
    FROM (SELECT *, unnest([ps, pe]) AS mark, unnest([1, -1]) AS step FROM plays)
    GROUP BY ALL
), swept AS (
    SELECT *, sum(step) OVER along AS running, lead(mark) OVER along - mark AS length
    FROM steps
    WINDOW along AS (PARTITION BY userid, cwareid, videoid ORDER BY mark)
)
SELECT userid, cwareid, videoid, coalesce(sum(length) FILTER (running > 0), 0)::BIGINT AS covered_s,
    count(*) FILTER (running > 0 AND running = step) AS n_stretches,
    max(mark)::BIGINT AS furthest_s, max(te) AS last_te
FROM swept
GROUP BY ALL
