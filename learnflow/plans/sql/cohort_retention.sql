-- uses: attempts
WITH members AS (
    SELECT courseid, userid, date_trunc('week', min(arrived_at))::DATE AS cohort_week
    FROM attempts
    GROUP BY ALL
), cohorts AS (
    SELECT courseid, cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT courseid, cohort_week, ((arrived_at::DATE - cohort_week) // 7)::INTEGER AS week_no,
    count(DISTINCT userid) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM attempts JOIN members USING (courseid, userid) JOIN cohorts USING (courseid, cohort_week)
GROUP BY courseid, cohort_week, week_no, cohort_size
