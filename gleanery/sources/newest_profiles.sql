-- The newest profile of each identified venue.
SELECT * FROM venue_profiles
WHERE venue_id <> ''
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY scraped_at DESC, profile_id DESC) = 1
