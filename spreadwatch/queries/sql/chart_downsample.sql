WITH bucketed AS (
    SELECT *, (exchange, symbol, time_bucket(INTERVAL 15 MINUTE, event_ts)) AS bucket FROM closes
)
SELECT exchange, symbol, event_ts, close_price,
       row_number() OVER (PARTITION BY bucket ORDER BY event_ts) = 1 AS is_first,
       row_number() OVER (PARTITION BY bucket ORDER BY event_ts DESC) = 1 AS is_last,
       row_number() OVER (PARTITION BY bucket ORDER BY close_price, event_ts) = 1 AS is_low,
       row_number() OVER (PARTITION BY bucket ORDER BY close_price DESC, event_ts) = 1 AS is_high
FROM bucketed QUALIFY is_first OR is_last OR is_low OR is_high
