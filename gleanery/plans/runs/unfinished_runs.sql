SELECT *, recovered_at IS NULL AS needs_restart
FROM (
    SELECT *, (
        SELECT min(c.started_at) FROM scraping_logs c
        WHERE c.status = 'completed' AND c.city_path = r.city_path AND c.started_at > r.started_at
    ) AS recovered_at
    FROM (
        SELECT workflow_id, city_path, min(started_at) AS started_at
        FROM scraping_logs
        WHERE workflow_id IS NOT NULL
        GROUP BY ALL
        HAVING bool_or(status = 'started') AND NOT bool_or(status IN ('completed', 'error'))
    ) r
)
