-- uses: jumps, attempts
SELECT v.partition_id, v.msg_offset, v.userid, v.arrived_at AS viewed_at,
    CASE WHEN a.arrived_at <= v.arrived_at + INTERVAL 30 MINUTE THEN a.arrived_at END
        AS first_attempt_at
FROM (FROM jumps WHERE page_id = 2 AND userid IS NOT NULL) v
    ASOF LEFT JOIN attempts a ON a.userid = v.userid AND v.arrived_at <= a.arrived_at
