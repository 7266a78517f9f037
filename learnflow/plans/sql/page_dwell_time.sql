-- uses: jumps
WITH visits AS (
    SELECT * FROM jumps WHERE device_id <> ''
), stays AS (
    SELECT j.page_id, epoch_us(n.arrived_at) - epoch_us(j.arrived_at) AS micros,
        CASE WHEN micros <= 1800000000 THEN micros // 1000000 END AS seconds
    FROM visits j
    ASOF LEFT JOIN visits n ON n.device_id = j.device_id AND j.arrived_at < n.arrived_at
)
SELECT page_id, count(*) AS n_jumps, count(*) - count(seconds) AS n_exits,
    avg(seconds) AS mean_s,
    list_sort(list(seconds))[(count(seconds) * 50 + 99) // 100] AS p50_s,
    list_sort(list(seconds))[(count(seconds) * 90 + 99) // 100] AS p90_s
FROM stays
GROUP BY page_id
