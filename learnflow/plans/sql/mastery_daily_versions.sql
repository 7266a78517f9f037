-- uses: attempts
WITH periods AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY userid, courseid, pointid ORDER BY valid_from) valid_to
    FROM (SELECT DISTINCT userid, courseid, pointid, arrived_at::DATE AS valid_from FROM attempts)
)
SELECT userid, courseid, pointid, valid_from, valid_to, count(*) AS qz_sum,
    count(DISTINCT questionid) AS qz_count, count(*) FILTER (is_correct) AS qz_istrue,
    qz_istrue / qz_sum AS correct_rate, qz_count / 30 * correct_rate AS mastery_rate
FROM periods JOIN attempts USING (userid, courseid, pointid)
WHERE arrived_at::DATE <= valid_from
GROUP BY userid, courseid, pointid, valid_from, valid_to
