-- uses: unread_jumps
WITH batch AS (
    SELECT page_id, min([last_page_id, next_page_id]) AS pair, count(*) AS added
    FROM unread_jumps
    GROUP BY ALL
), totals AS (
    SELECT page_id, coalesce(last_page_id, pair[1]) AS last_page_id,
        coalesce(next_page_id, pair[2]) AS next_page_id,
        coalesce(s.num, 0) + coalesce(added, 0) AS num,
        CASE WHEN s.num IS NULL AND page_id = 1 THEN '100%' ELSE jump_rate END AS jump_rate
    FROM page_jump_rate s FULL JOIN batch USING (page_id)
)
SELECT p.page_id, p.last_page_id, p.next_page_id, p.num,
    CASE WHEN p.page_id IN (2, 3) THEN
        coalesce(format('{:,}%', round_even(p.num / nullif(q.num, 0) * 100, 0)::BIGINT), '0%')
    ELSE p.jump_rate END AS jump_rate
FROM totals p LEFT JOIN totals q ON q.page_id = p.page_id - 1
