SELECT base_symbol, exchange_a, exchange_b, price_a, price_b, spread_pct, spread_abs,
       event_ts_a, event_ts_b, ts_diff_seconds
FROM unrecorded_pairs WHERE gap * 10000 >= lower_units
