SELECT batch_start,
    row_number() OVER (PARTITION BY batch_start ORDER BY partition_id, msg_offset)::INTEGER place,
    partition_id, msg_offset, msg_value
FROM (SELECT *, time_bucket(INTERVAL 3 SECOND, arrived_at) AS batch_start FROM qz_log)
QUALIFY place <= 10
