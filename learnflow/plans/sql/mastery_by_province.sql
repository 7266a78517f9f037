-- uses: mastery_backfill, located_views
WITH visits AS (
    SELECT userid, province, count(*) AS num FROM located_views WHERE province <> '0' GROUP BY ALL
), homes AS (
    SELECT userid, first(province ORDER BY num DESC, province) AS home FROM visits GROUP BY ALL
)
SELECT coalesce(home, '0') AS province, courseid, count(DISTINCT userid) AS n_learners,
    sum(m.qz_sum)::BIGINT AS qz_sum, sum(qz_istrue) / sum(m.qz_sum) AS correct_rate,
    avg(mastery_rate) AS mean_mastery
FROM mastery_backfill m LEFT JOIN homes USING (userid)
GROUP BY ALL
