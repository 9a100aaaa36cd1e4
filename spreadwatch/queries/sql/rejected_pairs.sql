SELECT symbol_a, symbol_b,
       CASE WHEN length(base_symbol) > 10 THEN 'long_symbol'
            WHEN spread_pct IS NULL THEN 'spread_overflow' END AS reason,
       base_symbol, count(*) AS pairs, min(event_ts_a) AS first_ts, max(event_ts_a) AS last_ts
FROM pairs WHERE gap * 2000 >= lower_units AND reason IS NOT NULL GROUP BY ALL
