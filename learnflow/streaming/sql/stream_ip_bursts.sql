-- uses: page_views
SELECT ip, date_trunc('minute', arrived_at) AS minute_start, count(*) AS n_views,
    count(DISTINCT nullif(device_id, '')) AS n_devices, count(userid) AS n_signed_in
FROM page_views
WHERE ip <> ''
GROUP BY ALL
HAVING count(*) >= 30
