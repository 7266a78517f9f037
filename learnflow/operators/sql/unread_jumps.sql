-- uses: jumps
SELECT * FROM jumps r
WHERE NOT EXISTS (
    FROM offset_manager o
    WHERE o.groupid = 'page_groupid' AND o.topic = 'page_topic'
        AND o.partition_id = r.partition_id AND o.until_offset > r.msg_offset
)
