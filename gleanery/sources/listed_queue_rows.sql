-- A pending queue row for the first listing of each queue key.
SELECT city_path || '_' || replace(lower(state), ' ', '_') AS full_path, state, city, entries, url,
       'pending' AS trigger_status,
       CASE WHEN entries >= 500 THEN 'high' WHEN entries >= 100 THEN 'medium' ELSE 'low' END AS scrape_priority,
       0 AS retry_count
FROM ({{sound_listings}})
QUALIFY row_number() OVER (PARTITION BY city_path || '_' || replace(lower(state), ' ', '_') ORDER BY line_no) = 1
