SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN largest_id END AS refers_to
FROM (
    SELECT page_id, payload,
        max(page_id) OVER (PARTITION BY payload) AS largest_id,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
