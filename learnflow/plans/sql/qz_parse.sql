-- uses: attempts
SELECT partition_id, msg_offset, userid, courseid, pointid, questionid, istrue, createtime,
    is_correct
FROM attempts
