SELECT line_no, city, state, entries, city_path, url, contains(lower(city), 'st. ') AS literal_match
FROM ({{sound_listings}})
WHERE regexp_matches(city, 'St. ', 'i')
