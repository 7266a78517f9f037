-- Every exercise record with its fields and, if it is no attempt, the reason.
WITH split AS (
    SELECT *, string_split(rtrim(msg_value, chr(9)), chr(9)) AS fields FROM qz_log
)
SELECT partition_id, msg_offset, arrived_at, msg_value,
    try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS userid,
    try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS courseid,
    try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS pointid,
    fields[4] AS questionid, fields[5] AS istrue, fields[6] AS createtime,
    istrue = '1' AS is_correct,
    CASE
        WHEN len(fields) IS DISTINCT FROM 6 THEN 'arity'
        WHEN userid IS NULL OR courseid IS NULL OR pointid IS NULL THEN 'bad_int'
    END AS reason
FROM split
