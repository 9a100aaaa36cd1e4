-- What detect_arbitrage inserts, apart from the ids.
SELECT base_symbol, exchange_a, exchange_b, price_a, price_b, spread_pct, spread_abs,
       event_ts_a, event_ts_b, ts_diff_seconds, (FROM clock) AS detected_at
FROM unrecorded_pairs
WHERE gap * 2000 >= lower_units AND least(event_ts_a, event_ts_b) >= (FROM clock) - INTERVAL 1 HOUR
