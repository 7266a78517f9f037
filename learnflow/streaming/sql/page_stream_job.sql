-- uses: page_count_upsert, province_merge, province_top3
SELECT 'page_jump_rate' AS target, page_id::VARCHAR AS item, num, jump_rate FROM page_count_upsert
UNION ALL
SELECT 'tmp_city_num_detail', province, num, NULL FROM province_merge
UNION ALL
SELECT 'top_city_num', province, num, NULL FROM province_top3
