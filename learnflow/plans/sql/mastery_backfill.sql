-- uses: attempts
SELECT userid, courseid, pointid, count(*) AS qz_sum,
    count(DISTINCT questionid) AS qz_count, count(*) FILTER (is_correct) AS qz_istrue,
    qz_istrue / qz_sum AS correct_rate, qz_count / 30 * correct_rate AS mastery_rate,
    min(createtime) AS createtime
FROM attempts
GROUP BY userid, courseid, pointid
