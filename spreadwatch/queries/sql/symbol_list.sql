SELECT DISTINCT base_symbol AS symbol
FROM coins WHERE event_ts >= (FROM clock) - INTERVAL 6 HOUR AND base_symbol IS NOT NULL
