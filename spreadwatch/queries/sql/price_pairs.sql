SELECT base_symbol, symbol_a, symbol_b, event_ts_a, event_ts_b, price_a, price_b, spread_abs,
       spread_pct, ts_diff_seconds
FROM pairs
