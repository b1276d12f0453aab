SELECT row_no, full_path, if(t.trigger_status = 'error', 'ready', t.trigger_status) AS trigger_status,
       if(t.trigger_status = 'error', NULL, last_error) AS last_error, retry_count,
       t.trigger_status IS NOT DISTINCT FROM 'error' AS was_reset
FROM city_tracker t
