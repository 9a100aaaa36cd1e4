SELECT date_trunc('hour', ingested_at) AS hour_bucket, source, count(*) AS records_ingested,
       count(*) FILTER (ingested_at > fetched_at + INTERVAL 1 HOUR) AS late_records
FROM market_ticks_raw WHERE ingested_at IS NOT NULL GROUP BY ALL
