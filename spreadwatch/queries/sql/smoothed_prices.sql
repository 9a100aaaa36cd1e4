WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY exchange, symbol ORDER BY event_ts) AS n FROM closes
), steps AS (
    SELECT exchange, symbol, event_ts, close_price, price AS smoothed, n FROM numbered WHERE n = 1
    UNION ALL
    SELECT exchange, symbol, event_ts, close_price, w * smoothed + (1 - w) * price, n
    FROM (SELECT c.*, p.smoothed, pow(0.5, (epoch_us(c.event_ts) - epoch_us(p.event_ts)) / 6e8) AS w
          FROM steps p JOIN numbered c
            ON c.exchange = p.exchange AND c.symbol = p.symbol AND c.n = p.n + 1)
)
SELECT * EXCLUDE (n) FROM steps
