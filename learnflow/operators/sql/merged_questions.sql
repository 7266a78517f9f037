-- All questions, stored or new, of the keys that have unread attempts.
-- uses: unread_attempts
WITH tried AS (
    SELECT userid, courseid, pointid, questionid FROM unread_attempts
    UNION
    SELECT userid, courseid, pointid, unnest(string_split(questionids, ','))
    FROM qz_point_history SEMI JOIN unread_attempts USING (userid, courseid, pointid)
)
SELECT userid, courseid, pointid, count(*) AS qz_count,
    string_agg(questionid, ',' ORDER BY questionid) AS questionids
FROM tried
GROUP BY ALL
