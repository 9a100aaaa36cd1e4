SELECT base_symbol, window_start, count(*) AS opportunities,
       avg(spread_pct::DOUBLE) AS mean_spread_pct, max(spread_pct) AS max_spread_pct
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, detected_at) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM arbitrage_opportunities WHERE detected_at IS NOT NULL
)
GROUP BY ALL
