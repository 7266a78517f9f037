-- Attempts with the device's time, null unless it is real and written exactly.
-- uses: attempts
SELECT * EXCLUDE (parsed),
    CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = createtime
        AND year(parsed) BETWEEN 1970 AND 2099 THEN parsed END AS answered_at
FROM (SELECT *, try_strptime(createtime, '%Y-%m-%d %H:%M:%S') AS parsed FROM attempts)
