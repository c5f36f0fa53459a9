WITH captures AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
           translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS host,
           array_to_string(list_reverse(string_split(regexp_replace(host, '^www\.', ''), '.')), ',')
               || ')' || coalesce(nullif(parts['path'], ''), '/')
               || regexp_extract(coalesce(url, ''), '^[^?#]*(\?[^#]*)', 1) AS url_key
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to, url_key,
       row_number() OVER (ORDER BY url_key, page_id) - 1 AS position,
       row_number() OVER (PARTITION BY url_key ORDER BY page_id) - 1 AS capture_no
FROM captures
