-- uses: timed_attempts
SELECT userid, courseid, pointid, questionid, count(*) AS n_attempts,
    count(*) FILTER (NOT is_correct) AS n_wrong, max(createtime) AS last_time
FROM timed_attempts
GROUP BY ALL
HAVING NOT last(is_correct ORDER BY createtime, partition_id, msg_offset)
