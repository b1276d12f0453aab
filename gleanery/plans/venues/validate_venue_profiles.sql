SELECT profile_id, [rule FOR rule IN verdicts IF rule IS NOT NULL] AS violations, violations = [] AS valid
FROM (
    SELECT profile_id, [
        if(venue_id IS NOT NULL, NULL, 'venue_id'),
        if(name <> '', NULL, 'name'),
        if(regexp_full_match(url, link), NULL, 'url'),
        if(category.kind IN ('vegan', 'vegetarian', 'veg-options'), NULL, 'category'),
        if(location.street_address <> '' AND location.city <> '' AND location.state <> '', NULL, 'address'),
        if(abs(location.coordinates.lat) <= 90 AND abs(location.coordinates.lng) <= 180, NULL, 'coordinates'),
        if(rating.score BETWEEN 0 AND 5 AND rating.review_count >= 0, NULL, 'rating'),
        if(p.hours.current_status IN ('open_now', 'closing_soon', 'closed'), NULL, 'hours'),
        if(pricing.price_range BETWEEN 1 AND 4, NULL, 'pricing'),
        if(regexp_full_match(media.primary_image.url, link), NULL, 'primary_image'),
        if(metadata.operational_status IN ('open', 'closing_soon', 'closed', 'temporarily_closed'), NULL,
           'operational_status'),
        if(NOT regexp_full_match(contact.phone, '\+?[\d\s\pZ\-()]+'), 'phone', NULL),
        if(NOT regexp_full_match(contact.website, link), 'website', NULL),
        if(NOT regexp_full_match(contact.email, '[^\s\pZ@]+@[^\s\pZ@]+\.[^\s\pZ@]+'), 'email', NULL),
        if(len([i FOR i IN media.additional_images
                IF i.alt_text IS NULL OR NOT coalesce(regexp_full_match(i.url, link), false)]) > 0,
                'additional_images', NULL)
    ] AS verdicts
    FROM (SELECT *, 'https?://[^\s\pZ/]+[^\s\pZ]*' AS link FROM venue_profiles) p
)
