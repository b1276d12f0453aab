SELECT venue_id, url, score,
       CASE WHEN missing[1] IN ('name', 'coordinates', 'category') THEN 'missing_essential'
            WHEN score >= 4 THEN 'high_rating' END AS reason,
       missing
FROM (
    SELECT venue_id, url, rating.score AS score, [field FOR field IN [
        if(name <> '', NULL, 'name'),
        if(location.coordinates IS NOT NULL, NULL, 'coordinates'),
        if(category.kind <> '', NULL, 'category'),
        if(rating.score <> 0, NULL, 'rating'),
        if(contact.phone <> '', NULL, 'phone'),
        if(p.hours.current_status <> '', NULL, 'status'),
        if(media.primary_image IS NOT NULL, NULL, 'image'),
        if(pricing.price_range <> 0, NULL, 'price'),
        if(len(cuisine.tags) > 0, NULL, 'tags')
    ] IF field IS NOT NULL] AS missing
    FROM ({{newest_profiles}}) p
)
WHERE len(missing) > 0 AND reason IS NOT NULL
