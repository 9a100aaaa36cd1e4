SELECT base_symbol AS symbol, exchange, event_ts, close_price
FROM coins WHERE event_ts >= (FROM clock) - INTERVAL 6 HOUR
