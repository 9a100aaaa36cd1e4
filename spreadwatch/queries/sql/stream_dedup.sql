SELECT symbol, exchange, event_ts, close_price, fetched_at, source_row_id, inserted_at
FROM prices
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, event_ts
                           ORDER BY inserted_at, source_row_id, fetched_at, close_price) = 1
