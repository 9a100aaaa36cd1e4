SELECT file_name, count(line_no) FILTER (reason IS NULL) AS rows_loaded,
       count(reason) AS rows_skipped, max(fetched_at) FILTER (reason IS NULL) AS last_fetched_at
FROM (SELECT DISTINCT file_name FROM load_triggers) LEFT JOIN judged_lines USING (file_name)
GROUP BY file_name
