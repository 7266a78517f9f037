-- uses: timed_attempts
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY userid, courseid, pointid ORDER BY createtime, partition_id, msg_offset
    ) AS number
    FROM timed_attempts
)
SELECT courseid, (2 ** floor(log2(number)))::BIGINT AS band_start, count(*) AS n_attempts,
    count(DISTINCT userid) AS n_learners, avg(is_correct::INTEGER) AS correct_rate
FROM numbered
GROUP BY ALL
