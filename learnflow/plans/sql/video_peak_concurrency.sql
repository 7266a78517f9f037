-- uses: plays
WITH steps AS (
    SELECT cwareid, userid, instant, sum(step) AS step
    FROM (SELECT cwareid, userid, unnest([ts, te]) AS instant, unnest([1, -1]) AS step
        FROM plays WHERE ts < te)
    GROUP BY ALL
), players AS (
    SELECT *, sum(step) OVER (PARTITION BY cwareid, userid ORDER BY instant) AS running FROM steps
), audience AS (
    SELECT cwareid, instant,
        sum(sign(running) - sign(running - step)) OVER (PARTITION BY cwareid ORDER BY instant)
            AS viewers
    FROM players
)
SELECT cwareid, max(viewers)::BIGINT AS peak_viewers,
    first(instant ORDER BY viewers DESC, instant) AS peak_ts
FROM audience
GROUP BY ALL
