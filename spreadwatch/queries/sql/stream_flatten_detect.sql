WITH flattened AS (
    SELECT *, replace(close_price::VARCHAR, '.', '')::HUGEINT AS units
    FROM judged_raw WHERE reason IS NULL AND event_ts >= (FROM clock) - INTERVAL 1 HOUR
    QUALIFY source_row_id = min(source_row_id) OVER (PARTITION BY symbol, exchange, event_ts)
), paired AS (
    SELECT split_part(b.symbol, '-', 1) AS base_symbol, a.exchange AS exchange_a,
           b.exchange AS exchange_b, a.close_price AS price_a, b.close_price AS price_b,
           (abs(a.units - b.units) * 200000000 // least(a.units, b.units) + 1) // 2 AS spread_pct,
           abs(price_a - price_b)::DECIMAL(28, 12) AS spread_abs,
           a.event_ts AS event_ts_a, b.event_ts AS event_ts_b,
           abs(date_diff('second', a.event_ts, b.event_ts)) AS ts_diff_seconds,
           list_sort([a.source_row_id, b.source_row_id], 'DESC') AS completion
    FROM flattened a JOIN flattened b
      ON regexp_replace(a.symbol, 'USDT$', '') = split_part(b.symbol, '-', 1)
    WHERE a.exchange = 'binance' AND b.exchange = 'coinbase' AND a.units > 0 AND b.units > 0
      AND abs(a.units - b.units) * 2000 >= least(a.units, b.units) AND ts_diff_seconds <= 60
)
SELECT * EXCLUDE (completion)
         REPLACE ((spread_pct::BIGINT * 0.000001)::DECIMAL(10, 6) AS spread_pct,
                  ts_diff_seconds::DECIMAL(10, 2) AS ts_diff_seconds)
FROM paired WHERE spread_pct < 10000000000 AND length(base_symbol) <= 10
QUALIFY row_number() OVER (PARTITION BY base_symbol, event_ts_a, event_ts_b ORDER BY completion) = 1
