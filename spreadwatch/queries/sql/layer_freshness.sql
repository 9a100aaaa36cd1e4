SELECT 'RAW.market_ticks_raw' AS layer, count(*) AS row_count, max(ingested_at) AS latest
FROM market_ticks_raw
UNION ALL SELECT 'STAGING.prices', count(*), max(event_ts) FROM prices
UNION ALL SELECT 'ANALYTICS.arbitrage_opportunities', count(*), max(detected_at)
          FROM arbitrage_opportunities
