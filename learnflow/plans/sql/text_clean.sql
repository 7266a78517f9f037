SELECT doc_id,
    CASE WHEN starts_with(text, '.') THEN '.' ELSE '' END
        || replace(regexp_replace(text, '^[0-9]+', ''), '.', '') AS cleaned
FROM documents
