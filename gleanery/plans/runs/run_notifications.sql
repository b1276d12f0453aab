SELECT call_id, succeeded, city || ', ' || state || if(succeeded, ' scraped successfully!', ' scraping failed!')
           AS headline,
       restaurants_found, pages_scraped, duration_seconds, error,
       concat_ws(chr(10), headline,
                 if(succeeded,
                    concat_ws(chr(10), 'Restaurants: ' || restaurants_found, 'Pages: ' || pages_scraped,
                              'Seconds: ' || duration_seconds),
                    coalesce('Error: ' || error, 'No error was reported')),
                 'URL: ' || url) AS message
FROM ({{parsed_calls}})
WHERE finished_at IS NOT NULL
