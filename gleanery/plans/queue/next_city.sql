SELECT id, state, city, entries, full_path, url, scrape_priority FROM ({{due_cities}}) WHERE position = 1
