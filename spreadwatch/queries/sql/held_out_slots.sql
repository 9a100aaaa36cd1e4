-- What spread_persistence_model returns, apart from the probability.
SELECT base_symbol, x.slot_start, 100 * x.gap / x.lower_units AS spread_pct,
       y.gap * 2000 >= y.lower_units AS label
FROM poll_slots x JOIN poll_slots y USING (base_symbol)
WHERE y.slot_start = x.slot_start + INTERVAL 5 MINUTE AND x.slot_start >= (FROM clock)::DATE
