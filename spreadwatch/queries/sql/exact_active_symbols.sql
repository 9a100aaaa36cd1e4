-- The numbers that approx_active_symbols estimates.
SELECT exchange, event_ts::DATE AS event_date, count(*) AS price_rows,
       count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, date_trunc('minute', event_ts))) AS symbol_minutes
FROM prices GROUP BY exchange, ROLLUP (event_date)
