SELECT city_path, count(*) FILTER (status IN ('completed', 'error')) AS runs,
       count(*) FILTER (status = 'error') AS errors,
       if(runs = 0, 0, 100 * (runs - errors) / runs) AS success_rate, errors > 10 AS over_cap
FROM scraping_logs
GROUP BY city_path
