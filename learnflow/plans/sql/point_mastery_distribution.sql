-- uses: mastery_backfill
SELECT courseid, pointid, count(*) AS n_learners, count(*) FILTER (qz_count >= 30) AS n_completed,
    avg(mastery_rate) AS mean_mastery, quantile_cont(mastery_rate, 0.25) AS p25,
    quantile_cont(mastery_rate, 0.5) AS p50, quantile_cont(mastery_rate, 0.75) AS p75
FROM mastery_backfill
GROUP BY ALL
