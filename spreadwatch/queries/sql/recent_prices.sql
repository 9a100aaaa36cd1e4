SELECT exchange, symbol, close_price, event_ts
FROM prices WHERE event_ts >= (FROM clock) - INTERVAL 30 MINUTE
