-- Every page record with its fields and, if it is no jump, the reason.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN
        CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END
    END AS object
    FROM page_log
)
SELECT partition_id, msg_offset, arrived_at, msg_value, object IS NOT NULL AS is_view,
    coalesce(object ->> 'uid', '') AS uid,
    coalesce(object ->> 'app_id', '') AS app_id,
    coalesce(object ->> 'device_id', '') AS device_id,
    coalesce(object ->> 'ip', '') AS ip,
    coalesce(object ->> 'last_page_id', '') AS last_text,
    coalesce(object ->> 'page_id', '') AS page_text,
    coalesce(object ->> 'next_page_id', '') AS next_text,
    try_cast(regexp_extract(uid, '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS userid,
    try_cast(regexp_extract(last_text, '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS last_page_id,
    try_cast(regexp_extract(page_text, '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS page_id,
    try_cast(regexp_extract(next_text, '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS next_page_id,
    CASE
        WHEN trim(coalesce(msg_value, ''), ' ' || chr(9)) = '' THEN 'blank'
        WHEN object IS NULL THEN 'malformed_json'
        WHEN last_page_id IS NULL OR page_id IS NULL OR next_page_id IS NULL THEN 'bad_int'
    END AS reason
FROM parsed
