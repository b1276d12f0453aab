SELECT row_number() OVER (ORDER BY sum(l.entries) DESC, state)::INTEGER AS position, state, count(*) AS cities,
       sum(l.entries)::BIGINT AS entries, (sum(count(*)) OVER ())::BIGINT AS all_cities,
       (sum(sum(l.entries)) OVER ())::BIGINT AS all_entries
FROM ({{sound_listings}}) l
GROUP BY state
QUALIFY position <= 10
