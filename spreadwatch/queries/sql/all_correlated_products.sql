-- The pairs that correlated_products looks for, by comparing every pair.
WITH unit AS (
    SELECT symbol, event_ts, log_return / sqrt(sum(log_return ** 2) OVER own) AS weight
    FROM candle_returns WHERE log_return <> 0
    WINDOW own AS (PARTITION BY symbol) QUALIFY count(*) OVER own >= 30
)
SELECT (a.symbol, b.symbol) AS pair, sum(a.weight * b.weight) AS similarity
FROM unit a JOIN unit b USING (event_ts) WHERE a.symbol < b.symbol
GROUP BY pair HAVING similarity >= 0.7
