-- uses: timed_attempts
WITH tries AS (
    SELECT userid, courseid, pointid, questionid, count(*) AS tried,
        count(*) FILTER (is_correct) AS solved,
        first(is_correct::INTEGER ORDER BY createtime, partition_id, msg_offset) AS first_try
    FROM timed_attempts
    GROUP BY ALL
), scored AS (
    SELECT *, (sum(first_try) OVER learner - first_try) / nullif(count(*) OVER learner - 1, 0) rest
    FROM tries
    WINDOW learner AS (PARTITION BY userid)
)
SELECT courseid, pointid, questionid, sum(tried)::BIGINT AS n_attempts, count(*) AS n_learners,
    sum(solved) / sum(tried) AS correct_rate, avg(first_try) AS first_try_rate,
    avg(rest) FILTER (first_try = 1) AS rest_if_right,
    avg(rest) FILTER (first_try = 0) AS rest_if_wrong
FROM scored
GROUP BY ALL
