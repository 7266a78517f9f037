-- uses: checked_pages
SELECT * FROM checked_pages WHERE reason IS NULL
