-- uses: timed_attempts
WITH answers AS (
    SELECT *, answered_at - lag(answered_at) OVER timeline > INTERVAL 3 SECONDS AS opens
    FROM (SELECT DISTINCT userid, courseid, pointid, questionid, istrue, answered_at FROM timed_attempts)
    WINDOW timeline AS (PARTITION BY userid, courseid, pointid ORDER BY answered_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid, courseid, pointid ORDER BY answered_at) AS run
    FROM answers
), judged AS (
    SELECT *, count(DISTINCT questionid) OVER (PARTITION BY userid, courseid, pointid, run) >= 5 AS rushed
    FROM numbered
), marked AS (
    SELECT *, bool_and(rushed) OVER (PARTITION BY userid, courseid, pointid, questionid) AS only_rushed
    FROM judged
)
SELECT userid, courseid, pointid, min(answered_at) AS started_at, max(answered_at) AS ended_at,
    count(*) AS n_attempts, count(*) FILTER (istrue = '1') AS n_correct,
    count(DISTINCT questionid) AS n_questions, count(DISTINCT questionid) FILTER (only_rushed) AS n_only_rushed
FROM marked WHERE rushed
GROUP BY userid, courseid, pointid, run
