-- Which pages are stored and which revisit them. Digests are checked against hashlib instead.
SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes,
       IF(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT *, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original FROM pages)
