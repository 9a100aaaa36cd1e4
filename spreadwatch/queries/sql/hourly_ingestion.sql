SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_bucket, source, count(*) AS records_ingested
FROM market_ticks_raw WHERE ingested_at >= (FROM clock) - INTERVAL 24 HOUR GROUP BY ALL
