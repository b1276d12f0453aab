SELECT full_path, state, city, entries, url, trigger_status, scrape_priority, retry_count, false AS inserted
FROM city_queue
UNION ALL
SELECT *, true FROM ({{listed_queue_rows}}) WHERE full_path NOT IN (SELECT full_path FROM city_queue)
