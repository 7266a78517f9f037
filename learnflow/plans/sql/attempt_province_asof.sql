-- uses: attempts, located_views
WITH last_views AS (
    SELECT userid, arrived_at, province, app_id
    FROM located_views
    WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, arrived_at ORDER BY partition_id DESC, msg_offset DESC
    ) = 1
)
SELECT a.partition_id, a.msg_offset, a.userid, v.arrived_at AS viewed_at, v.province, v.app_id
FROM attempts a ASOF LEFT JOIN last_views v ON a.userid = v.userid AND a.arrived_at >= v.arrived_at
