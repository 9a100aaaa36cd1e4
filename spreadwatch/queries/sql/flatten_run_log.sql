WITH seen AS (
    SELECT date_trunc('minute', ingested_at) AS minute_start, count(*) AS rows_seen
    FROM market_ticks_raw WHERE ingested_at IS NOT NULL GROUP BY ALL
), new_keys AS (
    SELECT date_trunc('minute', min(ingested_at)) AS first_minute
    FROM unstored_prices GROUP BY symbol, exchange, event_ts
)
SELECT minute_start + INTERVAL 1 MINUTE AS scheduled_time, 'TASK_FLATTEN_MARKET_TICKS' AS name,
       'SUCCEEDED' AS state, rows_seen, count(first_minute) AS rows_inserted,
       format('Stream had {} rows; inserted {} new rows', rows_seen, rows_inserted) AS return_value
FROM seen LEFT JOIN new_keys ON first_minute = minute_start
GROUP BY minute_start, rows_seen
