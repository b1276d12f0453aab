WITH winners AS (
    SELECT * EXCLUDE (record_id) FROM ({{fitting_records}})
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY scraped_at DESC, record_id DESC) = 1
)
SELECT *, if(venue_id IN (SELECT venue_id FROM restaurants), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT * EXCLUDE (id, created_at, updated_at), 'kept' FROM restaurants ANTI JOIN winners USING (venue_id)
