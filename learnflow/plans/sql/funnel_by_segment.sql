-- uses: located_views
SELECT dt, province, app_id, count(*) FILTER (page_id = 1) AS num1,
    count(*) FILTER (page_id = 2) AS num2, count(*) FILTER (page_id = 3) AS num3,
    coalesce(num2 / nullif(num1, 0), 0) AS rate2, coalesce(num3 / nullif(num2, 0), 0) AS rate3
FROM (SELECT *, arrived_at::DATE AS dt FROM located_views)
WHERE reason IS NULL AND page_id IN (1, 2, 3)
GROUP BY CUBE (dt, province, app_id)
HAVING count(*) > 0
