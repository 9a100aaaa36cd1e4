WITH reached AS (
    SELECT *, date_trunc('minute', event_ts) + to_minutes(unnest(range(11))) AS minute_ts
    FROM (FROM tickers UNION ALL FROM candles)
)
SELECT base_symbol, minute_ts,
       arg_max(close_price, event_ts) FILTER (exchange = 'binance') AS binance,
       arg_max(close_price, event_ts) FILTER (exchange = 'coinbase') AS coinbase
FROM reached WHERE event_ts <= minute_ts AND minute_ts < event_ts + INTERVAL 10 MINUTE
GROUP BY ALL
