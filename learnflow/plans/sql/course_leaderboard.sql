-- uses: mastery_backfill
WITH scores AS (
    SELECT courseid, userid, count(*) AS n_points, sum(mastery_rate) AS score
    FROM mastery_backfill
    GROUP BY ALL
)
SELECT courseid,
    row_number() OVER (PARTITION BY courseid ORDER BY round(score, 9) DESC, userid)::INTEGER place,
    userid, n_points, score
FROM scores
QUALIFY place <= 10
