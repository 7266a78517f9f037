-- uses: page_views
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
        THEN string_split(ip, '.')::BIGINT[] END AS octets
    FROM page_views
), addressed AS (
    SELECT *, CASE WHEN list_max(octets) <= 255
        THEN octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] END AS address
    FROM split
), matched AS (
    -- Ranges do not overlap, so only the last one that starts at or before an address can hold it.
    SELECT addressed.*, CASE WHEN address <= hi THEN region END AS region
    FROM addressed ASOF LEFT JOIN ip_range ON address >= lo
)
SELECT *, region IS NOT NULL AS is_covered,
    coalesce(string_split(region, '|')[1], '0') AS country,
    coalesce(string_split(region, '|')[3], '0') AS province,
    coalesce(string_split(region, '|')[4], '0') AS city,
    coalesce(string_split(region, '|')[5], '0') AS isp
FROM matched
