SELECT * EXCLUDE (line_text) FROM ({{sound_log_lines}})
