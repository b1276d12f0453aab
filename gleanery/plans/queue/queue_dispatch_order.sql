SELECT id, full_path, entries, scrape_priority, position, (position + 2) // 3 AS batch_no FROM ({{due_cities}})
