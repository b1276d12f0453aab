-- The backup and the last two of ten loads remain. The ninth ends 27 days into March.
WITH remaining(version, loaded_until) AS (
    VALUES (0, TIMESTAMPTZ '-infinity'), (9, TIMESTAMPTZ '2025-03-28 00:00:00+00'), (10, TIMESTAMPTZ 'infinity')
), candidates AS (
    SELECT * FROM remaining, restaurants
    UNION ALL BY NAME
    SELECT * FROM remaining JOIN ({{fitting_records}}) ON scraped_at < loaded_until
)
SELECT version, venue_id, name, type, rating, price_range, city_path, scraped_at
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY version, venue_id ORDER BY id DESC NULLS FIRST, scraped_at DESC, record_id DESC
) = 1
