SELECT row_number() OVER (ORDER BY entries DESC, line_no)::INTEGER AS position, city, state, full_path, entries
FROM (SELECT * FROM ({{sound_listings}}) QUALIFY line_no = min(line_no) OVER (PARTITION BY full_path))
QUALIFY position <= 20
