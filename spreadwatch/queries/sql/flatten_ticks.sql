SELECT symbol, exchange, event_ts, open_price, high_price, low_price, close_price, volume,
       fetched_at, source_row_id, (FROM clock) AS inserted_at
FROM unstored_prices
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, event_ts
                           ORDER BY fetched_at, source_row_id) = 1
