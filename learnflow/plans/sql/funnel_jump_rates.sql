-- uses: jumps
WITH totals AS (
    SELECT page_id, min([last_page_id, next_page_id]) AS pair, count(*) AS num
    FROM jumps
    GROUP BY ALL
)
SELECT p.page_id, p.pair[1] AS last_page_id, p.pair[2] AS next_page_id, p.num,
    CASE WHEN p.page_id = 1 THEN '100%' WHEN p.page_id IN (2, 3) THEN
        coalesce(format('{:,}%', round_even(p.num / nullif(q.num, 0) * 100, 0)::BIGINT), '0%')
    END AS jump_rate
FROM totals p LEFT JOIN totals q ON q.page_id = p.page_id - 1
