SELECT q.id AS queue_id,
       row_number() OVER (PARTITION BY q.id ORDER BY rating DESC NULLS LAST, review_count DESC, venue_id)::INTEGER
           AS position,
       venue_id, name, rating, review_count
FROM ({{queue_paths}}) q
JOIN ({{restaurant_paths}}) r USING (path)
WHERE review_count >= CASE WHEN entries < 30 THEN 2 WHEN entries > 200 THEN 8 ELSE 5 END
QUALIFY position <= CASE WHEN entries < 30 THEN least(entries, 20) WHEN entries > 200 THEN 100 ELSE 50 END
