SELECT base_symbol, price_a, price_b, spread_pct, ts_diff_seconds, detected_at
FROM arbitrage_opportunities
ORDER BY spread_pct DESC, base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b, id
LIMIT 20
