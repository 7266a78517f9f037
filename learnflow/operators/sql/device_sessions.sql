-- uses: jumps
WITH marked AS (
    SELECT *, row_number() OVER arrival AS step,
        arrived_at > lag(arrived_at) OVER arrival + INTERVAL 30 MINUTE AS opens
    FROM jumps
    WHERE device_id <> ''
    WINDOW arrival AS (PARTITION BY device_id ORDER BY arrived_at, partition_id, msg_offset)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY step) AS visit
    FROM marked
)
SELECT device_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS n_jumps,
    arg_min(page_id, step) AS entry_page_id, arg_max(page_id, step) AS exit_page_id,
    bool_or(page_id = 3) AS converted
FROM numbered
GROUP BY device_id, visit
