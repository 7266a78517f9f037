-- uses: records
SELECT * FROM records r
WHERE NOT EXISTS (
    FROM offset_manager o
    WHERE o.groupid = 'raw_groupid' AND o.topic = r.topic
        AND o.partition_id = r.partition_id AND o.until_offset > r.msg_offset
)
