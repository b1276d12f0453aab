SELECT profile_id,
       CASE WHEN category.label ILIKE '%vegan%' AND category.label NOT ILIKE '%friendly%' THEN 'vegan'
            WHEN category.label ILIKE '%vegetarian%' THEN 'vegetarian'
            WHEN category.label ILIKE '%veg-friendly%' OR category.label ILIKE '%vegan-friendly%' THEN 'veg-friendly'
       END AS vegan_category,
       vegan_category IS NOT NULL AS has_vegan_options, vegan_category IS NOT DISTINCT FROM 'vegan' AS is_fully_vegan
FROM venue_profiles
