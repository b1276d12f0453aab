SELECT page_id, length(html)::INTEGER AS html_length, contains(html, 'venue-list-item') AS has_venue_marker,
       contains(html, 'card-listing') AS has_card_marker, (len(split(html, '<div')) - 1)::INTEGER AS div_count,
       (len(split(html, '<a')) - 1)::INTEGER AS link_count,
       len(regexp_extract_all(html, '<h[1-6]'))::INTEGER AS heading_count,
       len([q FOR q IN regexp_extract_all(html, 'https://maps\.example/maps\?q=([^"]+)', 1) IF contains(q,
           ',')])::INTEGER
           AS coordinate_links,
       regexp_extract_all(html, '(?s)<h4[^>]*venue-list-item-name[^>]*>.*?<a[^>]*>([^<]+)</a>', 1)[:3] AS sample_names
FROM (SELECT page_id, coalesce(html, '') AS html FROM site_pages)
