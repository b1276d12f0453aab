SELECT page_id, (length(parts.head) + 1)::INTEGER AS match_start, parts.hit AS "matched",
       right(parts.head, 200) || parts.hit || left(parts.tail, 500) AS context
FROM (
    SELECT page_id, regexp_extract(html, '(?i)^((?s).*?)(venue.*?>)((?s).*)', ['head', 'hit', 'tail']) AS parts
    FROM site_pages
)
WHERE parts.hit <> ''
