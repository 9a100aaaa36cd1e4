WITH marked AS (
    SELECT *, event_ts_a - lag(event_ts_a) OVER (PARTITION BY base_symbol ORDER BY event_ts_a)
              > INTERVAL 10 MINUTE AS opens
    FROM arbitrage_opportunities
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY base_symbol ORDER BY event_ts_a) AS episode
    FROM marked
)
SELECT base_symbol, min(event_ts_a) AS started_at, max(event_ts_a) AS ended_at,
       count(*) AS opportunities, count(*) FILTER (price_a < price_b) AS a_cheaper,
       max(spread_pct) AS peak_spread_pct,
       first(event_ts_a ORDER BY spread_pct DESC, event_ts_a) AS peak_at
FROM numbered GROUP BY base_symbol, episode
