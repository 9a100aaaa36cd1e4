WITH moves AS (
    SELECT exchange, event_ts::DATE AS event_date, symbol,
           arg_min(close_price, event_ts) AS first_close, arg_max(close_price, event_ts) AS last_close,
           arg_min(units, event_ts) AS start_units, arg_max(units, event_ts) - start_units AS change
    FROM closes GROUP BY exchange, event_date, symbol HAVING count(*) >= 2
)
-- Reduced to lowest terms, equal changes give equal doubles.
SELECT exchange, event_date,
       row_number() OVER (PARTITION BY exchange, event_date ORDER BY
           abs(change // gcd(change, start_units)) / (start_units // gcd(change, start_units)) DESC,
           symbol)::INT AS place,
       symbol, first_close, last_close, 100 * change / start_units AS change_pct
FROM moves QUALIFY place <= 20
