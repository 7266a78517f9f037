-- uses: plays
SELECT edutypeid, subjectid, cwareid, chapterid, sourcetype, count(*) AS n_plays,
    count(DISTINCT userid) AS n_viewers, sum(te - ts)::BIGINT AS wall_ms,
    sum(pe - ps)::BIGINT AS content_s
FROM (SELECT DISTINCT * FROM plays)
GROUP BY ALL
