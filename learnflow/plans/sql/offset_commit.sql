-- uses: records
WITH readers (groupid, topic) AS (
    VALUES ('qz_point_group', 'qz_log'), ('page_groupid', 'page_topic'),
        ('raw_groupid', 'qz_log'), ('raw_groupid', 'page_topic')
), moved AS (
    SELECT groupid, topic, partition_id, max(msg_offset) + 1 AS until_offset
    FROM readers JOIN records USING (topic)
        LEFT JOIN offset_manager o USING (groupid, topic, partition_id)
    WHERE o.until_offset IS NULL OR msg_offset >= o.until_offset
    GROUP BY ALL
)
SELECT * FROM moved
UNION ALL BY NAME
SELECT * FROM offset_manager ANTI JOIN moved USING (groupid, topic, partition_id)
