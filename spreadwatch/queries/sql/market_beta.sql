SELECT y.symbol, count(*) AS matches,
       CASE WHEN count(DISTINCT x.log_return) > 1 THEN regr_slope(y.log_return, x.log_return) END AS beta,
       CASE WHEN count(DISTINCT x.log_return) > 1 AND count(DISTINCT y.log_return) > 1
            THEN corr(y.log_return, x.log_return) END AS correlation
FROM candle_returns y JOIN candle_returns x USING (event_ts)
WHERE x.symbol = 'BTC-USD' GROUP BY y.symbol HAVING count(*) >= 3
