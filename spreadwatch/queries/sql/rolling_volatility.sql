WITH moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY exchange, symbol ORDER BY event_ts)) AS log_return
    FROM closes
)
SELECT exchange, symbol, event_ts, log_return, count(*) OVER last_hour AS window_rows,
       avg(price) OVER last_hour AS mean_close,
       sqrt(sum(log_return * log_return) OVER last_hour) AS volatility
FROM moves
WINDOW last_hour AS (PARTITION BY exchange, symbol ORDER BY event_ts
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
