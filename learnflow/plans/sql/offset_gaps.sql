-- uses: records
WITH neighbours AS (
    SELECT topic, partition_id,
        lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1
            AS first_missing,
        msg_offset - 1 AS last_missing
    FROM records
)
SELECT *, last_missing - first_missing + 1 AS n_missing FROM neighbours WHERE n_missing > 0
