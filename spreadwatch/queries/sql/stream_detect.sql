SELECT base_symbol, event_ts_a, event_ts_b, price_a, price_b, spread_pct,
       greatest(inserted_at_a, inserted_at_b) AS detected_at
FROM pairs
WHERE inserted_at_a IS NOT NULL AND inserted_at_b IS NOT NULL
  AND least(event_ts_a, event_ts_b) >= detected_at - INTERVAL 1 HOUR
  AND gap * 2000 >= lower_units AND spread_pct IS NOT NULL AND length(base_symbol) <= 10
QUALIFY row_number() OVER (PARTITION BY base_symbol, event_ts_a, event_ts_b
                           ORDER BY detected_at, price_a, price_b) = 1
