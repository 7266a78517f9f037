-- uses: jumps
SELECT *, sum(num) OVER (PARTITION BY page_id ORDER BY dt)::BIGINT AS running_num
FROM (SELECT strftime(arrived_at, '%Y%m%d') AS dt, page_id, count(*) AS num FROM jumps GROUP BY ALL)
