WITH by_minute AS (
    SELECT base_symbol, exchange, date_trunc('minute', event_ts) AS m, arg_max(price, event_ts) AS price
    FROM (FROM tickers UNION ALL FROM candles) GROUP BY ALL
), moves AS (
    SELECT base_symbol, exchange, later.m,
           greatest(-0.01, least(0.01, ln(later.price / earlier.price))) AS r
    FROM by_minute later JOIN by_minute earlier USING (base_symbol, exchange)
    WHERE earlier.m = later.m - INTERVAL 5 MINUTE
)
SELECT base_symbol, date_diff('minute', t.m, c.m)::INT AS lag_minutes, count(*) AS matches,
       CASE WHEN count(DISTINCT t.r) > 1 AND count(DISTINCT c.r) > 1
            THEN corr(t.r, c.r) END AS correlation
FROM moves t JOIN moves c USING (base_symbol)
WHERE t.exchange = 'binance' AND c.exchange = 'coinbase' AND abs(date_diff('minute', t.m, c.m)) <= 3
GROUP BY base_symbol, lag_minutes HAVING count(*) >= 3
