SELECT run_id, city_path, count(*) AS total_restaurants, max(page_number) AS pages_scraped,
       coalesce([{type: e.key, venues: e.value::BIGINT} FOR e IN list_sort(map_entries(histogram(type)))], []) AS types,
       avg(rating) AS avg_rating, count(latitude + longitude) AS restaurants_with_coordinates
FROM (SELECT DISTINCT * FROM scraped_venues)
GROUP BY run_id, city_path
