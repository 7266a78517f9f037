-- uses: attempts
SELECT * FROM attempts r
WHERE NOT EXISTS (
    FROM offset_manager o
    WHERE o.groupid = 'qz_point_group' AND o.topic = 'qz_log'
        AND o.partition_id = r.partition_id AND o.until_offset > r.msg_offset
)
