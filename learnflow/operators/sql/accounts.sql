-- The earliest sign-up of each userid.
WITH sign_ups AS (
    SELECT try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS userid,
        fields[2] AS app_id, fields[4] AS channel,
        try_cast(regexp_extract(
            fields[3], '^(19[7-9]\d|20\d\d)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'
        ) AS TIMESTAMP) AS signed_up_at
    FROM (SELECT string_split(line, chr(9)) AS fields FROM register_log)
    WHERE len(fields) = 4
)
SELECT * FROM sign_ups
WHERE userid IS NOT NULL AND signed_up_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY signed_up_at, app_id, channel) = 1
