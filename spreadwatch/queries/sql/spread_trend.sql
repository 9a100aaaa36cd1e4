SELECT base_symbol AS symbol, detected_at, spread_pct
FROM arbitrage_opportunities WHERE detected_at >= (FROM clock) - INTERVAL 24 HOUR
