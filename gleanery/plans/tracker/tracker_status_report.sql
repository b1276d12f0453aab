SELECT 'status' AS section, trigger_status AS label, NULL::BIGINT AS row_no, count(*) AS cities
FROM city_tracker WHERE trigger_status IS NOT NULL GROUP BY trigger_status
UNION ALL BY NAME
SELECT 'priority' AS section, scrape_priority AS label, count(*) AS cities
FROM city_tracker WHERE scrape_priority IS NOT NULL GROUP BY scrape_priority
UNION ALL BY NAME
(SELECT 'recent' AS section, trigger_status AS label, row_no, city, state, restaurants_found, last_scraped
 FROM city_tracker WHERE last_scraped IS NOT NULL ORDER BY last_scraped DESC, row_no LIMIT 10)
UNION ALL BY NAME
SELECT 'errors' AS section, row_no, city, state, last_error, retry_count FROM city_tracker WHERE last_error IS NOT NULL
