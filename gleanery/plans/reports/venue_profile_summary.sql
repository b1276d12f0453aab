SELECT location.state AS state, location.city AS city, count(*) AS total_venues,
       [{label: e.key, venues: e.value::BIGINT}
        FOR e IN list_sort(map_entries(histogram(coalesce(category.kind, 'unknown'))))] AS by_type,
       [{label: e.key, venues: e.value::BIGINT} FOR e IN list_sort(map_entries(histogram(
           if(pricing.price_range BETWEEN 1 AND 4, repeat('$', pricing.price_range), 'Unknown'))))] AS by_price,
       avg(nullif(rating.score, 0)) AS avg_rating, count(*) FILTER (metadata.is_top_rated) AS top_rated,
       count(location.coordinates) AS with_coordinates, count(nullif(contact.phone, '')) AS with_phone,
       count(*) FILTER (p.hours.current_status = 'open_now') AS open_now
FROM ({{newest_profiles}}) p
GROUP BY 1, 2
