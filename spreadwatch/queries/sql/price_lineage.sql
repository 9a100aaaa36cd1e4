SELECT exchange,
       CASE WHEN source_row_id IS NULL THEN 'no_pointer' WHEN id IS NULL THEN 'archived'
            ELSE 'traced' END AS lineage,
       s3_file_name, count(*) AS price_rows, count(DISTINCT symbol) AS symbols,
       max(date_diff('second', ingested_at, inserted_at)) AS max_wait_seconds
FROM prices LEFT JOIN market_ticks_raw ON id = source_row_id GROUP BY ALL
