-- uses: timed_attempts
SELECT date_trunc('hour', answered_at) AS hour_start, courseid, count(*) AS n_attempts,
    count(*) FILTER (is_correct) AS n_correct, count(DISTINCT userid) AS n_learners,
    n_correct / n_attempts AS correct_rate
FROM timed_attempts
GROUP BY hour_start, courseid
