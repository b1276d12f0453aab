SELECT *, NULL::TIMESTAMPTZ AS last_scraped, NULL::VARCHAR AS error_message,
       full_path IN (SELECT full_path FROM city_queue) AS was_queued
FROM ({{listed_queue_rows}})
