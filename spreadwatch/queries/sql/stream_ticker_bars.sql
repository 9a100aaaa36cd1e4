WITH ticks AS (
    SELECT DISTINCT symbol, event_ts, close_price AS price
    FROM prices WHERE exchange = 'binance' AND close_price > 0
)
SELECT symbol, date_trunc('minute', event_ts) AS minute_start,
       first(price ORDER BY event_ts, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY event_ts, price) AS close_price, count(*) AS ticks
FROM ticks GROUP BY ALL
