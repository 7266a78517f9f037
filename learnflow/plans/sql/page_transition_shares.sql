-- uses: jumps
SELECT *, num / sum(num) OVER (PARTITION BY page_id) AS share,
    row_number() OVER (PARTITION BY page_id ORDER BY num DESC, next_page_id)::INTEGER AS place
FROM (SELECT page_id, next_page_id, count(*) AS num FROM jumps GROUP BY ALL)
