-- uses: page_views
SELECT partition_id, msg_offset, uid, app_id, device_id, ip,
    last_text AS last_page_id, page_text AS page_id, next_text AS next_page_id
FROM page_views
