-- uses: jumps
WITH steps AS (
    SELECT arrived_at::DATE AS dt, userid, page_id, arrived_at FROM jumps WHERE userid IS NOT NULL
), step1 AS (
    SELECT dt, userid, min(arrived_at) AS at1 FROM steps WHERE page_id = 1 GROUP BY ALL
), step2 AS (
    SELECT dt, userid, min(arrived_at) AS at2
    FROM steps JOIN step1 USING (dt, userid)
    WHERE page_id = 2 AND arrived_at > at1
    GROUP BY ALL
), step3 AS (
    SELECT dt, userid, min(arrived_at) AS at3
    FROM steps JOIN step2 USING (dt, userid)
    WHERE page_id = 3 AND arrived_at > at2
    GROUP BY ALL
)
SELECT dt, count(at1) AS n_step1, count(at2) AS n_step2, count(at3) AS n_step3
FROM step1 LEFT JOIN step2 USING (dt, userid) LEFT JOIN step3 USING (dt, userid)
GROUP BY dt
