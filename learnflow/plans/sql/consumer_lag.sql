-- uses: records
WITH stored AS (
    SELECT * FROM offset_manager WHERE topic IN ('qz_log', 'page_topic')
), wanted AS (
    SELECT groupid, topic, partition_id FROM stored
    UNION
    SELECT groupid, topic, r.partition_id
    FROM stored JOIN (SELECT DISTINCT topic, partition_id FROM records) r USING (topic)
), joined AS (
    SELECT *, msg_offset >= coalesce(until_offset, msg_offset) AS is_unread
    FROM wanted LEFT JOIN stored USING (groupid, topic, partition_id)
        LEFT JOIN records USING (topic, partition_id)
)
SELECT groupid, topic, partition_id, coalesce(until_offset, min(msg_offset)) AS start_offset,
    max(msg_offset) + 1 AS end_offset, count(*) FILTER (is_unread) AS n_unread,
    min(arrived_at) FILTER (is_unread) AS oldest_unread,
    CASE
        WHEN end_offset IS NULL THEN 'empty'
        WHEN until_offset IS NULL THEN 'fresh'
        WHEN until_offset < min(msg_offset) THEN 'expired'
        WHEN until_offset > end_offset THEN 'ahead'
        ELSE 'ok'
    END AS status
FROM joined
GROUP BY groupid, topic, partition_id, until_offset
