SELECT userid, courseid, pointid, 'no_detail' AS problem
FROM qz_point_history ANTI JOIN qz_point_detail USING (userid, courseid, pointid)
UNION ALL
SELECT userid, courseid, pointid, 'no_history'
FROM qz_point_detail ANTI JOIN qz_point_history USING (userid, courseid, pointid)
UNION ALL
SELECT userid, courseid, pointid, 'count_mismatch'
FROM qz_point_detail JOIN qz_point_history USING (userid, courseid, pointid)
WHERE qz_count <> list_unique(string_split(questionids, ','))
UNION ALL
SELECT userid, courseid, pointid, 'rate_mismatch'
FROM qz_point_detail
WHERE qz_sum <= 0
    OR abs(correct_rate - qz_istrue / qz_sum) > 1e-9
    OR abs(mastery_rate - qz_count / 30 * qz_istrue / qz_sum) > 1e-9
