-- uses: attempts
WITH first_seen AS (
    SELECT userid, courseid, pointid, questionid, min(arrived_at) AS reached_at
    FROM attempts
    GROUP BY ALL
)
SELECT userid, courseid, pointid,
    row_number() OVER (PARTITION BY userid, courseid, pointid ORDER BY reached_at)::INTEGER
        AS milestone,
    reached_at
FROM first_seen
QUALIFY milestone IN (10, 20, 30)
