-- uses: jumps
SELECT last_page_id, page_id, next_page_id, count(*) AS num FROM jumps GROUP BY ALL
