SELECT *, event_ts::DATE AS event_date FROM prices
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, event_ts
    ORDER BY fetched_at, source_row_id, close_price, open_price, high_price, low_price, volume,
             inserted_at) = 1
