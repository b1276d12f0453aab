SELECT trigger_status, count(*) AS city_count, sum(entries)::BIGINT AS total_entries,
       ((20000 * count(*) // (SELECT count(*) FROM city_queue) + 1) // 2 * 0.01)::DECIMAL(5, 2) AS percentage
FROM city_queue
GROUP BY trigger_status
