-- uses: mastery_state_audit
WITH judged AS (
    SELECT d.*, coalesce(list_unique(string_split(questionids, ','))::BIGINT, qz_count) AS listed,
        CASE WHEN qz_sum <= 0 THEN 'unrepairable' WHEN is_wrong THEN 'repaired' ELSE 'kept' END AS outcome
    FROM qz_point_detail d
    LEFT JOIN qz_point_history USING (userid, courseid, pointid)
    LEFT JOIN (
        SELECT DISTINCT userid, courseid, pointid, true AS is_wrong
        FROM mastery_state_audit WHERE problem LIKE '%mismatch'
    ) USING (userid, courseid, pointid)
)
SELECT userid, courseid, pointid, qz_sum, qz_count, qz_istrue, correct_rate, mastery_rate,
    createtime, updatetime, outcome
FROM judged WHERE outcome <> 'repaired'
UNION ALL
SELECT userid, courseid, pointid, qz_sum, listed, qz_istrue, qz_istrue / qz_sum,
    listed / 30 * (qz_istrue / qz_sum), createtime, '2024-04-01 00:00:00', outcome
FROM judged WHERE outcome = 'repaired'
