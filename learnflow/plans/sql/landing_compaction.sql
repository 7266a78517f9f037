-- The lines of each day, which compaction must not change. File counts depend on the run.
SELECT strftime(arrived_at, '%Y%m%d') AS dt, count(*) AS n_lines,
    count(DISTINCT msg_value) AS n_distinct, sum(strlen(msg_value))::BIGINT AS n_bytes
FROM page_log
WHERE msg_value IS NOT NULL
GROUP BY ALL
