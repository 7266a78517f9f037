-- Every video line with its fields and, if it is no play, the reason.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN
        CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END
    END AS object
    FROM course_learn_log
)
SELECT file_name, line,
    userid: try_cast(regexp_extract(object ->> 'userId', '^[+-]?[0-9]+$') AS INTEGER)::BIGINT,
    cwareid: try_cast(regexp_extract(object ->> 'cwareId', '^[+-]?[0-9]+$') AS INTEGER)::BIGINT,
    videoid: try_cast(regexp_extract(object ->> 'videoId', '^[+-]?[0-9]+$') AS INTEGER)::BIGINT,
    chapterid: try_cast(regexp_extract(object ->> 'chapterId', '^[+-]?[0-9]+$') AS INTEGER)::BIGINT,
    edutypeid: try_cast(regexp_extract(object ->> 'edutypeId', '^[+-]?[0-9]+$') AS INTEGER)::BIGINT,
    subjectid: try_cast(regexp_extract(object ->> 'subjectId', '^[+-]?[0-9]+$') AS INTEGER)::BIGINT,
    sourcetype: coalesce(object ->> 'sourceType', ''),
    speed: try_cast(regexp_extract(object ->> 'speed', '^[+-]?[0-9]+$') AS INTEGER),
    ts: try_cast(regexp_extract(object ->> 'ts', '^[+-]?[0-9]+$') AS BIGINT),
    te: try_cast(regexp_extract(object ->> 'te', '^[+-]?[0-9]+$') AS BIGINT),
    ps: try_cast(regexp_extract(object ->> 'ps', '^[+-]?[0-9]+$') AS INTEGER),
    pe: try_cast(regexp_extract(object ->> 'pe', '^[+-]?[0-9]+$') AS INTEGER),
    reason: CASE
        WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
        WHEN object IS NULL THEN 'malformed_json'
        WHEN list_count([
            userid, cwareid, videoid, chapterid, edutypeid, subjectid, speed, ts, te, ps, pe
        ]) < 11 THEN 'bad_int'
        WHEN ps < 0 OR pe < ps THEN 'bad_positions'
        WHEN ts < 0 OR te < ts OR te >= 4102444800000 THEN 'bad_times'
    END
FROM parsed
