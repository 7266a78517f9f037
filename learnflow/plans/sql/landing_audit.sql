-- uses: records, raw_landing_job
WITH sent AS (
    SELECT topic, strftime(arrived_at, '%Y%m%d') AS dt, msg_value AS line
    FROM records
    WHERE msg_value IS NOT NULL
), lines AS (
    SELECT 'sent' AS kind, * FROM sent
    UNION ALL SELECT 'archived', * FROM raw_landing_job
    UNION ALL SELECT 'missing', * FROM (FROM sent EXCEPT ALL FROM raw_landing_job)
    UNION ALL SELECT 'extra', * FROM (FROM raw_landing_job EXCEPT ALL FROM sent)
)
SELECT topic, dt,
    count(*) FILTER (kind = 'sent') AS n_sent,
    count(*) FILTER (kind = 'archived') AS n_archived,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'extra') AS n_extra
FROM lines
GROUP BY topic, dt
