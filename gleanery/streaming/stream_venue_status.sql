SELECT venue_id, last(status ORDER BY scraped_at, profile_id) AS operational_status, max(scraped_at) AS last_seen,
       count(*) AS sightings, count(*) FILTER (shut > was_shut) AS closures,
       count(*) FILTER (shut < was_shut) AS reopenings
FROM (
    SELECT venue_id, scraped_at, profile_id, metadata.operational_status AS status, status LIKE '%closed' AS shut,
           lag(shut) OVER (PARTITION BY venue_id ORDER BY scraped_at, profile_id) AS was_shut
    FROM venue_profiles
    WHERE venue_id <> '' AND status IN ('open', 'closing_soon', 'closed', 'temporarily_closed')
)
GROUP BY venue_id
