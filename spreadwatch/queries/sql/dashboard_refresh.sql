SELECT 'kpis' AS panel, 1::BIGINT AS row_count, NULL::TIMESTAMP AS newest
UNION ALL SELECT 'latest_prices', count(*), max(event_ts) FROM newest
UNION ALL SELECT 'recent_opportunities', least(count(*), 100), max(detected_at)
          FROM arbitrage_opportunities
UNION ALL SELECT 'spread_trend', count(*), max(detected_at) FROM arbitrage_opportunities
          WHERE detected_at >= (FROM clock) - INTERVAL 24 HOUR
UNION ALL SELECT 'price_history', count(*), max(event_ts) FROM prices
          WHERE event_ts >= (FROM clock) - INTERVAL 6 HOUR
UNION ALL SELECT 'hourly_ingestion', count(DISTINCT (date_trunc('hour', ingested_at), source)),
                 date_trunc('hour', max(ingested_at))
          FROM market_ticks_raw WHERE ingested_at >= (FROM clock) - INTERVAL 24 HOUR
UNION ALL SELECT 'layer_freshness', 3, greatest(
          (SELECT max(ingested_at) FROM market_ticks_raw), (SELECT max(event_ts) FROM prices),
          (SELECT max(detected_at) FROM arbitrage_opportunities))
