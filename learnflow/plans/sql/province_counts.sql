-- uses: located_views
SELECT province, count(*) AS num FROM located_views GROUP BY ALL
