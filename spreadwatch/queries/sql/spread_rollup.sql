WITH once AS (
    SELECT *, event_ts_a::DATE AS event_date FROM arbitrage_opportunities
    QUALIFY id = min(id) OVER (PARTITION BY base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b)
)
SELECT ['coin_day', 'coin', 'day', 'all'][grouping(base_symbol, event_date) + 1] AS level,
       base_symbol, event_date, count(*) AS opportunities,
       count(*) FILTER (price_a < price_b) AS a_cheaper, avg(spread_pct::DOUBLE) AS mean_spread_pct,
       list(spread_pct ORDER BY spread_pct)[(count(*) + 1) // 2] AS median_spread_pct,
       max(spread_pct) AS max_spread_pct
FROM once GROUP BY CUBE (base_symbol, event_date) HAVING count(*) > 0
