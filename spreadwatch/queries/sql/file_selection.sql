SELECT file_name, count(*) AS notifications, min(notified_at) AS first_notified_at,
       max(size_bytes) AS size_bytes
FROM load_triggers ANTI JOIN market_ticks_raw ON s3_file_name = file_name
GROUP BY file_name
