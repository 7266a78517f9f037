-- uses: located_views
SELECT partition_id, msg_offset, ip, address, country, province, city, isp FROM located_views
