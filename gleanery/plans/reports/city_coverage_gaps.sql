SELECT q.id, full_path, entries, count(r.id) AS stored, greatest(0, entries - count(r.id)) AS missing,
       if(entries > 0, count(r.id) / entries, NULL) AS coverage, 100 * count(r.id) < 98 * entries::BIGINT AS below_goal
FROM ({{queue_paths}}) q
LEFT JOIN ({{restaurant_paths}}) r USING (path)
GROUP BY q.id, full_path, entries
