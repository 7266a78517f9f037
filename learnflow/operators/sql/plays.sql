-- uses: checked_plays
SELECT * EXCLUDE (file_name, line, reason) FROM checked_plays WHERE reason IS NULL
