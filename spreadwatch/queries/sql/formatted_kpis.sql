WITH widest AS (
    SELECT (max(spread_pct) * 1000000)::BIGINT AS millionths FROM arbitrage_opportunities
)
SELECT 'raw_total' AS metric, format('{:,}', count(*)) AS display FROM market_ticks_raw
UNION ALL SELECT 'staging_total', format('{:,}', count(*)) FROM prices
UNION ALL SELECT 'arb_total', format('{:,}', count(*)) FROM arbitrage_opportunities
UNION ALL SELECT 'arb_24h', format('{:,}', count(*)) FROM arbitrage_opportunities
          WHERE detected_at >= (FROM clock) - INTERVAL 24 HOUR
UNION ALL SELECT 'max_spread', CASE WHEN millionths <> 0
          THEN format('{:.3f}%', round_even(millionths / 1000, 0) / 1000) ELSE 'n/a' END FROM widest
