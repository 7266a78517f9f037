-- uses: located_views
SELECT country, province, city, count(*) AS n_views,
    count(DISTINCT nullif(device_id, '')) AS n_devices, count(DISTINCT userid) AS n_learners
FROM located_views
GROUP BY ROLLUP (country, province, city)
HAVING count(*) > 0
