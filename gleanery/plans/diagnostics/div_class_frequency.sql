SELECT class_value, count(*) AS occurrences, count(DISTINCT page_id) AS pages
FROM (SELECT page_id, unnest(regexp_extract_all(html, '<div[^>]*class="([^"]*)"', 1)) AS class_value FROM site_pages)
WHERE regexp_matches(class_value, '(?i)venue|restaurant|listing|card|item')
GROUP BY class_value
