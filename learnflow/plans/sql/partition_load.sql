-- uses: records
WITH batches AS (
    SELECT topic, partition_id, time_bucket(INTERVAL 3 SECOND, arrived_at) AS batch_start,
        count(*) AS n, coalesce(sum(strlen(msg_value)), 0) AS bytes
    FROM records
    GROUP BY ALL
)
SELECT topic, partition_id, sum(n)::BIGINT AS n_records, sum(bytes)::BIGINT AS n_bytes,
    max(n) AS peak_records, first(batch_start ORDER BY n DESC, batch_start) AS peak_start,
    sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS share
FROM batches
GROUP BY topic, partition_id
