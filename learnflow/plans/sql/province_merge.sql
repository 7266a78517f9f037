-- uses: unread_views
WITH batch AS (SELECT province, count(*) AS added FROM unread_views GROUP BY ALL)
SELECT province, coalesce(s.num, 0) AS stored_num, coalesce(added, 0) AS batch_num,
    stored_num + batch_num AS num
FROM tmp_city_num_detail s FULL JOIN batch USING (province)
