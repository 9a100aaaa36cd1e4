WITH names AS (
    SELECT file_name FROM landing_lines
    UNION SELECT file_name FROM file_events
    UNION SELECT s3_file_name FROM market_ticks_raw WHERE s3_file_name IS NOT NULL
), counted AS (
    SELECT file_name,
           (SELECT count(*) FROM landing_lines l
            WHERE l.file_name = n.file_name AND trim(line, ' ') <> '') AS line_count,
           (SELECT count(*) FROM file_events e
            WHERE e.file_name = n.file_name AND event_name LIKE 'ObjectCreated:%') AS notifications,
           (SELECT count(*) FROM market_ticks_raw WHERE s3_file_name = n.file_name) AS raw_rows
    FROM names n
)
SELECT *, CASE WHEN raw_rows > 0 AND line_count = 0 THEN 'archived'
               WHEN raw_rows > 0 AND raw_rows = line_count THEN 'complete'
               WHEN raw_rows > 0 AND raw_rows < line_count THEN 'short'
               WHEN raw_rows > 0 THEN 'excess'
               WHEN file_name NOT LIKE 'raw/%' OR file_name NOT LIKE '%.jsonl' THEN 'ignored'
               WHEN line_count = 0 THEN 'empty'
               WHEN notifications = 0 THEN 'unannounced'
               ELSE 'pending' END AS status
FROM counted
