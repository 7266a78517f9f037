SELECT 'qz_log' AS topic, * FROM qz_log
UNION ALL
SELECT 'page_topic', * FROM page_log
