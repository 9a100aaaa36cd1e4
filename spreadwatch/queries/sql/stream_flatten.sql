SELECT symbol, exchange, event_ts, open_price, high_price, low_price, close_price, volume,
       fetched_at, source_row_id
FROM unstored_prices
QUALIFY source_row_id = min(source_row_id) OVER (PARTITION BY symbol, exchange, event_ts)
