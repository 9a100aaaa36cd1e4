-- What volatility_forecast returns, apart from the forecast.
WITH periods AS (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, event_ts) AS period_start,
           avg(abs(log_return)) AS measured
    FROM candle_returns GROUP BY ALL HAVING count(*) >= 5
)
SELECT symbol, y.period_start, x.measured AS previous, y.measured AS actual
FROM periods x JOIN periods y USING (symbol)
WHERE y.period_start = x.period_start + INTERVAL 15 MINUTE AND y.period_start >= (FROM clock)::DATE
