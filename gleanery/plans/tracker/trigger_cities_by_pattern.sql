SELECT row_no, city, if(matches > 0, 'pending', trigger_status) AS trigger_status,
       if(matches > 0, 0, retry_count) AS retry_count, matches
FROM (
    SELECT *, len([p FOR p IN ['dravenmoor', 'moor$', '^st. ', 'SÃO', 'no such town']
                   IF regexp_matches(city, '(?i)' || p)])::INTEGER AS matches
    FROM city_tracker
)
