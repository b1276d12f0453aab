WITH logs AS (
    SELECT id, city_path, status, restaurants_found, duration_seconds, started_at, completed_at FROM scraping_logs
)
SELECT 'latest' AS section, row_number() OVER (ORDER BY started_at DESC NULLS LAST, id) AS position, *
FROM logs QUALIFY position <= 20
UNION ALL
SELECT 'ended_24h', row_number() OVER (ORDER BY completed_at DESC, id), *
FROM logs WHERE completed_at > TIMESTAMPTZ '2025-03-30 00:00:00+00'
