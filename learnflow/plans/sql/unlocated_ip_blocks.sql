-- uses: located_views
SELECT array_to_string(octets[1:3], '.') AS block, count(*) AS n_views,
    count(DISTINCT address) AS n_addresses
FROM located_views
WHERE address IS NOT NULL AND NOT is_covered
GROUP BY 1
