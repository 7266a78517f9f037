-- uses: jumps
WITH RECURSIVE moves AS (
    SELECT last_page_id AS origin, page_id FROM jumps
    UNION
    SELECT page_id, next_page_id FROM jumps
), site AS (
    SELECT origin AS page_id FROM moves WHERE origin > 0
    UNION
    SELECT page_id FROM moves WHERE page_id > 0
), walks (page_id, depth) AS (
    SELECT page_id, 0 FROM site WHERE page_id = 1
    UNION
    SELECT m.page_id, w.depth + 1
    FROM walks w JOIN moves m ON m.origin = w.page_id
    WHERE m.page_id > 0 AND w.depth < (SELECT count(*) FROM site)
), depths AS (
    SELECT page_id, min(depth) AS depth FROM site LEFT JOIN walks USING (page_id) GROUP BY ALL
)
SELECT page_id, depth, (
    SELECT min(m.origin)
    FROM moves m JOIN depths above ON above.page_id = m.origin
    WHERE m.page_id = d.page_id AND above.depth = d.depth - 1
) AS via_page_id
FROM depths d
