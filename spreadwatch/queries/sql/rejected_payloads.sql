SELECT source_row_id AS id, exchange AS source, s3_file_name, reason
FROM judged_raw WHERE reason IS NOT NULL
