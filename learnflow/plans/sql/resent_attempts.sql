-- uses: attempts
SELECT userid, courseid, pointid, questionid, istrue, createtime, count(*) AS n_copies,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM attempts
GROUP BY ALL
HAVING count(*) > 1
