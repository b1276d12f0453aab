SELECT profile_id,
       regexp_replace(regexp_replace(lower(name), '[^a-z0-9\s\pZ-]', '', 'g'), '[\s\pZ-]+', '-', 'g') || '-' || venue_id
           AS slug,
       regexp_replace(regexp_replace(contact.phone, '[^\d\s\pZ+()-]', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           AS phone,
       regexp_replace(media.primary_image.url, '/\d+/', '/150/') AS thumbnail_url,
       regexp_replace(media.primary_image.url, '/\d+/', '/500/') AS medium_url,
       regexp_replace(media.primary_image.url, '/\d+/', '/1024/') AS large_url,
       repeat('$', if(pricing.price_range BETWEEN 1 AND 4, pricing.price_range, 1)) AS price_text,
       coalesce(contains(url, 'directory.example/reviews/') AND length(url) > 30, false) AS is_venue_url,
       coalesce(abs(location.coordinates.lat) <= 90 AND abs(location.coordinates.lng) <= 180, false) AS coordinates_ok
FROM venue_profiles
