SELECT nullif(venue_id, '') AS id, nullif(name, '') AS name, nullif(category.kind, '') AS type,
       nullif(p.rating.score, 0) AS rating, nullif(p.rating.review_count, 0) AS review_count,
       nullif(pricing.price_range, 0) AS price_range, nullif(location.coordinates.lat, 0) AS lat,
       nullif(location.coordinates.lng, 0) AS lng, nullif(location.street_address, '') AS address,
       nullif(contact.phone, '') AS phone, nullif(description, '') AS description,
       nullif(array_to_string(cuisine.features, ', '), '') AS features,
       p.hours.current_status IS NOT DISTINCT FROM 'open_now' AS is_open,
       coalesce(metadata.is_top_rated, false) AS is_top_rated, nullif(url, '') AS url
FROM venue_profiles p
