SELECT city_path, run_date, count(DISTINCT run_id) AS runs, count(DISTINCT record_id) AS records,
       count(DISTINCT nullif(venue_id, '')) AS venues
FROM (
    SELECT *, make_timestamp(epoch_us(min(scraped_at) OVER (PARTITION BY run_id, city_path)))::DATE AS run_date
    FROM scraped_venues
)
GROUP BY city_path, run_date
