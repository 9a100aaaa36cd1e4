WITH later AS (
    SELECT id, base_symbol, sign(price_a - price_b) AS direction,
           (SELECT arg_max(close_price, event_ts) FROM tickers t WHERE t.base_symbol = o.base_symbol
            AND event_ts > event_ts_a AND event_ts <= event_ts_a + INTERVAL 10 MINUTE) AS a,
           (SELECT arg_max(close_price, event_ts) FROM candles c WHERE c.base_symbol = o.base_symbol
            AND event_ts > event_ts_a AND event_ts <= event_ts_a + INTERVAL 10 MINUTE) AS b
    FROM arbitrage_opportunities o
)
SELECT id, base_symbol, a AS later_price_a, b AS later_price_b,
       CASE WHEN a IS NULL OR b IS NULL THEN 'unknown'
            WHEN abs(a - b) * 2000 < least(a, b) THEN 'closed'
            WHEN sign(a - b) = direction THEN 'persisted' ELSE 'reversed' END AS outcome
FROM later
