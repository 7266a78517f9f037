-- uses: checked_pages
SELECT * FROM checked_pages WHERE is_view
