-- uses: page_views
WITH RECURSIVE uses AS (
    SELECT DISTINCT userid, nullif(device_id, '') AS device FROM page_views WHERE userid IS NOT NULL
), anchored AS (
    SELECT userid, min(userid) OVER (PARTITION BY device) AS anchor
    FROM uses
    WHERE device IS NOT NULL
), links AS (
    SELECT userid AS a, anchor AS b FROM anchored UNION SELECT anchor, userid FROM anchored
), reaches (userid, origin) AS (
    SELECT userid, userid FROM uses
    UNION
    SELECT b, origin FROM reaches JOIN links ON a = userid WHERE origin < b
), members AS (
    SELECT userid, min(origin) AS cluster_id FROM reaches GROUP BY ALL
), clusters AS (
    SELECT cluster_id, count(DISTINCT userid) AS n_accounts, count(DISTINCT device) AS n_devices
    FROM members JOIN uses USING (userid)
    GROUP BY ALL
)
SELECT userid, cluster_id, n_accounts, n_devices FROM members JOIN clusters USING (cluster_id)
