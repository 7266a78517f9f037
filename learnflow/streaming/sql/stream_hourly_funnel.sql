-- uses: jumps
SELECT date_trunc('hour', arrived_at) AS hour_start,
    count(*) FILTER (page_id = 1) AS num1,
    count(*) FILTER (page_id = 2) AS num2,
    count(*) FILTER (page_id = 3) AS num3,
    if(num1 = 0, 0, num2 / num1) AS rate2,
    if(num2 = 0, 0, num3 / num2) AS rate3
FROM jumps
WHERE page_id IN (1, 2, 3)
GROUP BY hour_start
