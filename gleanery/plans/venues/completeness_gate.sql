SELECT profile_id,
       if(name <> '', 1, 0) + if(location.coordinates IS NULL, 0, 1) + if(category.kind <> '', 1, 0) AS essential,
       if(rating.score <> 0, 1, 0) + if(contact.phone <> '', 1, 0) + if(p.hours.current_status <> '', 1, 0)
           AS important,
       if(media.primary_image IS NULL, 0, 1) + if(pricing.price_range <> 0, 1, 0) + if(len(cuisine.tags) > 0, 1, 0)
           AS nice_to_have,
       (40 * essential + 35 * important + 25 * nice_to_have) / 300 AS completeness,
       0.40 * essential + 0.35 * important + 0.25 * nice_to_have >= 1.80
           AND location.coordinates.lat IS NOT NULL AND location.coordinates.lng IS NOT NULL AS passed
FROM venue_profiles p
