-- uses: mastery_backfill
SELECT userid, courseid, count(*) AS n_points, count(*) FILTER (qz_count >= 30) AS n_completed,
    sum(m.qz_sum)::BIGINT AS qz_sum, sum(m.qz_istrue)::BIGINT AS qz_istrue,
    sum(m.qz_istrue) / sum(m.qz_sum) AS correct_rate, avg(mastery_rate) AS mean_mastery
FROM mastery_backfill m
GROUP BY ALL
