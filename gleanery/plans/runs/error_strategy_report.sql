SELECT code, code IN ('NETWORK_ERROR', 'RATE_LIMIT_ERROR') AS retryable,
       CASE code WHEN 'NETWORK_ERROR' THEN 'retry_with_backoff' WHEN 'RATE_LIMIT_ERROR' THEN 'exponential_backoff'
                 WHEN 'PARSE_ERROR' THEN 'log_and_continue' WHEN 'VALIDATION_ERROR' THEN 'fix_and_retry'
                 WHEN 'CAPTCHA' THEN 'manual_intervention' END AS strategy,
       count(*) AS errors, count(DISTINCT city_path) AS cities, max(started_at) AS last_seen
FROM (
    SELECT *, CASE WHEN error_message LIKE 'NetworkError%' THEN 'NETWORK_ERROR'
                   WHEN error_message LIKE 'RateLimitError%' THEN 'RATE_LIMIT_ERROR'
                   WHEN error_message LIKE 'ParseError%' THEN 'PARSE_ERROR'
                   WHEN error_message LIKE 'ValidationError%' THEN 'VALIDATION_ERROR'
                   WHEN error_message ILIKE '%captcha%' THEN 'CAPTCHA'
                   ELSE 'UNKNOWN' END AS code
    FROM scraping_logs
    WHERE status = 'error'
)
GROUP BY code
