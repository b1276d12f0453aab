-- The lines of the listings file with seven non-empty fields and a number as the fifth.
SELECT line_no, f[1] AS state, f[2] AS state_path, f[3] AS city, f[4] AS city_path,
       try_cast(f[5] AS INTEGER) AS entries, f[6] AS full_path, f[7] AS url
FROM (
    SELECT line_no,
           [if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM city_listing_lines
)
WHERE len(f) = 7 AND NOT list_contains(f, '') AND regexp_full_match(f[5], '[0-9]{1,9}')
