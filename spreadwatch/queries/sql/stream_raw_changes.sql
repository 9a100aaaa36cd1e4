SELECT id, source,
       CASE source WHEN 'binance' THEN 'ticker' WHEN 'coinbase' THEN 'candle' ELSE 'none' END AS route,
       fetched_at, payload
FROM market_ticks_raw
