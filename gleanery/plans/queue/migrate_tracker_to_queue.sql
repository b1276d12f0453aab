WITH defaulted AS (
    SELECT * REPLACE (
        if(trigger_status IS NULL OR trigger_status = 'ready', 'pending', trigger_status) AS trigger_status,
        coalesce(scrape_priority, 'medium') AS scrape_priority,
        coalesce(retry_count, 0) AS retry_count
    )
    FROM city_tracker
), checked AS (
    SELECT *, [rule FOR rule IN [
        if(state IS NULL, 'state', NULL),
        if(city IS NULL, 'city', NULL),
        if(entries IS NULL, 'entries', NULL),
        if(full_path IS NULL, 'full_path', NULL),
        if(url IS NULL, 'url', NULL),
        if(trigger_status IN ('pending', 'running', 'completed', 'error', 'skip'), NULL, 'trigger_status'),
        if(scrape_priority IN ('high', 'medium', 'low'), NULL, 'scrape_priority')
    ] IF rule IS NOT NULL] AS broken
    FROM defaulted
)
SELECT row_no, full_path, trigger_status, scrape_priority, retry_count,
       if(broken = [] AND row_no > min(row_no) OVER (PARTITION BY full_path, broken), ['duplicate'], broken)
           AS violations,
       violations = [] AS loaded
FROM checked
