-- uses: accounts, attempts
WITH practice AS (
    SELECT userid, date_trunc('second', arrived_at) AS practised_at FROM attempts
    UNION ALL
    SELECT userid, try_cast(regexp_extract(
        createtime, '^(19[7-9]\d|20\d\d)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'
    ) AS TIMESTAMP)
    FROM qz_point_history
), delays AS (
    SELECT channel, date_trunc('week', signed_up_at)::DATE AS signup_week,
        date_diff('second', signed_up_at, min(practised_at) FILTER (practised_at >= signed_up_at)) AS delay
    FROM accounts LEFT JOIN practice USING (userid)
    GROUP BY userid, channel, signed_up_at
)
SELECT channel, signup_week, count(*) AS n_accounts, count(delay) AS n_activated,
    count(*) FILTER (delay <= 86400) AS n_within_day, count(*) FILTER (delay <= 604800) AS n_within_week,
    list(delay ORDER BY delay)[(count(delay) * 50 + 99) // 100] AS p50_s,
    list(delay ORDER BY delay)[(count(delay) * 90 + 99) // 100] AS p90_s
FROM delays GROUP BY ALL
