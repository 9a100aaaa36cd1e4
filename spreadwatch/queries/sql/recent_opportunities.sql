SELECT base_symbol AS symbol, exchange_a, price_a, exchange_b, price_b, spread_pct,
       ts_diff_seconds, detected_at
FROM arbitrage_opportunities
ORDER BY detected_at DESC NULLS LAST, base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b, id
LIMIT 100
