WITH lines AS (
    SELECT * FROM ({{sound_log_lines}}) QUALIFY line_no = min(line_no) OVER (PARTITION BY line_text)
), marked AS (
    SELECT *, lead(success) OVER history AS next_success,
           row_number() OVER history - row_number() OVER (PARTITION BY full_path, success ORDER BY logged_at, line_no)
               AS stretch
    FROM lines
    WINDOW history AS (PARTITION BY full_path ORDER BY logged_at, line_no)
)
SELECT runs[3].line_no AS line_no, full_path, runs[1].logged_at AS first_failed_at, runs[3].logged_at AS alerted_at,
       runs[3].error AS error, len(runs) AS failures, coalesce(runs[-1].next_success, false) AS recovered
FROM (
    SELECT full_path, list(marked ORDER BY logged_at, line_no) AS runs
    FROM marked WHERE NOT success GROUP BY full_path, stretch
)
WHERE len(runs) >= 3
