SELECT page_id, pattern, len(found)::INTEGER AS matches,
       if(len(found) <= 5 AND pattern NOT LIKE '%tags', [left(hit, 100) FOR hit IN found[:3]], []) AS samples
FROM (
    SELECT page_id, search[1] AS pattern, regexp_extract_all(coalesce(html, ''), '(?i)' || search[2]) AS found
    FROM (
        SELECT *, unnest([
            ['venue_list_item', 'venue-list-item'], ['card_listing', 'card-listing'], ['data_id', 'data-id="[^"]*"'],
            ['headings', '<h[1-6][^>]*>.*?</h[1-6]>'], ['map_links', 'https://maps\.example/maps[^"]*'],
            ['ratings', 'rating[^>]*>'], ['addresses', 'address[^>]*>']
        ] || [[word || '_tags', '<[^>]*' || word || '[^>]*>'] FOR word IN ['venue', 'listing', 'card', 'item']])
        AS search
        FROM site_pages
    )
)
