-- uses: unread_attempts, merged_questions
WITH batch AS (
    SELECT userid, courseid, pointid, questionids, min(createtime) AS createtime
    FROM unread_attempts JOIN merged_questions USING (userid, courseid, pointid)
    GROUP BY ALL
)
SELECT userid, courseid, pointid, b.questionids,
    coalesce(h.createtime, b.createtime) AS createtime,
    CASE WHEN h.createtime IS NULL THEN b.createtime ELSE '2024-04-01 00:00:00' END AS updatetime
FROM batch b LEFT JOIN qz_point_history h USING (userid, courseid, pointid)
UNION ALL BY NAME
SELECT * FROM qz_point_history ANTI JOIN batch USING (userid, courseid, pointid)
