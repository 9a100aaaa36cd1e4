SELECT base_symbol, event_ts_a, event_ts_b, price_a, price_b, 100 * gap / lower_units AS spread_pct
FROM pairs WHERE gap * 2000 >= lower_units
