-- uses: unread_attempts, merged_questions
WITH batch AS (
    SELECT userid, courseid, pointid, qz_count, count(*) AS tried,
        count(*) FILTER (is_correct) AS solved, min(createtime) AS createtime
    FROM unread_attempts JOIN merged_questions USING (userid, courseid, pointid)
    GROUP BY ALL
), totals AS (
    SELECT userid, courseid, pointid, tried + coalesce(d.qz_sum, 0) AS qz_sum, b.qz_count,
        solved + coalesce(d.qz_istrue, 0) AS qz_istrue,
        coalesce(d.createtime, b.createtime) AS createtime
    FROM batch b LEFT JOIN qz_point_detail d USING (userid, courseid, pointid)
)
SELECT * EXCLUDE (createtime), qz_istrue / qz_sum AS correct_rate,
    qz_count / 30 * correct_rate AS mastery_rate, createtime, '2024-04-01 00:00:00' AS updatetime
FROM totals
UNION ALL BY NAME
SELECT * FROM qz_point_detail ANTI JOIN batch USING (userid, courseid, pointid)
