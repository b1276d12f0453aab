SELECT row_no, city, state, full_path, url, entries::VARCHAR AS entries, scrape_priority
FROM city_tracker
WHERE row_no = (SELECT min(row_no) FROM city_tracker WHERE trigger_status = 'pending')
