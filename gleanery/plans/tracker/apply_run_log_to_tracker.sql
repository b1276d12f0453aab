WITH lines AS (
    SELECT * FROM ({{sound_log_lines}}) QUALIFY line_no = min(line_no) OVER (PARTITION BY line_text)
), cities AS (
    SELECT full_path, last(lines ORDER BY logged_at, line_no) AS run,
           list(success ORDER BY logged_at DESC, line_no DESC) AS backwards
    FROM lines
    GROUP BY full_path
)
SELECT row_no, full_path,
       if(run IS NULL, trigger_status, if(run.success, 'completed', 'error')) AS trigger_status,
       coalesce(run.logged_at, last_scraped) AS last_scraped,
       if(run IS NULL, restaurants_found, if(run.success, coalesce(run.restaurants_found, 0), 0)) AS restaurants_found,
       if(run IS NULL, last_error, if(run.success, NULL, run.error)) AS last_error,
       if(run IS NULL, retry_count,
          coalesce(list_position(backwards, true) - 1, coalesce(retry_count, 0) + len(backwards)))::INTEGER
          AS retry_count
FROM city_tracker
LEFT JOIN cities USING (full_path)
