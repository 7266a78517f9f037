-- uses: attempts
SELECT userid, courseid, pointid,
    string_agg(DISTINCT questionid, ',' ORDER BY questionid) AS questionids,
    min(createtime) AS createtime
FROM attempts
GROUP BY userid, courseid, pointid
