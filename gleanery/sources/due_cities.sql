-- The due queue rows, numbered in scraping order.
SELECT *, row_number() OVER (
    ORDER BY list_position(['high', 'medium', 'low'], scrape_priority) NULLS LAST, entries DESC, created_at NULLS LAST,
    id
) AS position
FROM city_queue
WHERE trigger_status = 'pending' AND (last_scraped IS NULL OR last_scraped < TIMESTAMPTZ '2025-03-30 00:00:00+00')
