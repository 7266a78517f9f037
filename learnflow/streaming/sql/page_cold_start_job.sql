-- uses: funnel_jump_rates, province_counts
SELECT 'page_jump_rate' AS target, page_id::VARCHAR AS item, num, jump_rate FROM funnel_jump_rates
UNION ALL
SELECT 'tmp_city_num_detail', province, num, NULL FROM province_counts
UNION ALL (
    SELECT 'top_city_num', province, num, NULL
    FROM province_counts
    ORDER BY num DESC, province
    LIMIT 3
)
