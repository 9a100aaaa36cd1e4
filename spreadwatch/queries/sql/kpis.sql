SELECT (SELECT count(*) FROM market_ticks_raw) AS raw_total,
       (SELECT count(*) FROM prices) AS staging_total,
       count(*) AS arb_total, max(spread_pct) AS max_spread,
       count(*) FILTER (detected_at >= (FROM clock) - INTERVAL 24 HOUR) AS arb_24h
FROM arbitrage_opportunities
