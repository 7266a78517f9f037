-- uses: plays
WITH cuts AS (
    SELECT DISTINCT cwareid, videoid, unnest([ps, pe]) AS from_s FROM plays
), counted AS (
    SELECT c.cwareid, c.videoid, from_s, count(DISTINCT userid) AS n_viewers
    FROM cuts c LEFT JOIN plays p
        ON p.cwareid = c.cwareid AND p.videoid = c.videoid AND ps <= from_s AND from_s < pe
    GROUP BY ALL
), steps AS (
    SELECT * FROM counted
    QUALIFY n_viewers <> lag(n_viewers, 1, 0) OVER (PARTITION BY cwareid, videoid ORDER BY from_s)
)
SELECT cwareid, videoid, from_s, n_viewers,
    n_viewers - lag(n_viewers, 1, 0) OVER (PARTITION BY cwareid, videoid ORDER BY from_s) AS change
FROM steps
