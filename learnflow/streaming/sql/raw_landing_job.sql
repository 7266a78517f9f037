-- uses: unlanded_records
SELECT topic, strftime(arrived_at, '%Y%m%d') AS dt, msg_value AS line
FROM unlanded_records
WHERE msg_value IS NOT NULL
