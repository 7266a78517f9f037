-- uses: checked_plays
SELECT file_name, line, reason, count(*) AS n_copies
FROM checked_plays
WHERE reason IS NOT NULL
GROUP BY ALL
