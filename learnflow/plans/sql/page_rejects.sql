-- uses: checked_pages
SELECT partition_id, msg_offset, reason, msg_value, is_view AS counts_for_province
FROM checked_pages
WHERE reason IS NOT NULL
