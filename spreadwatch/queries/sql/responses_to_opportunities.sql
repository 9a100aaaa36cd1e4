WITH named AS (
    SELECT source, fetched_at, fetched_at AS event_ts,
           CASE WHEN json_type(record, '$.symbol') = 'VARCHAR' THEN record ->> '$.symbol' END AS symbol,
           record ->> ['$.lastPrice', '$.openPrice', '$.highPrice', '$.lowPrice', '$.volume'] AS texts
    FROM landed_records WHERE source = 'binance'
    UNION ALL
    SELECT source, fetched_at,
           CASE WHEN epoch = floor(epoch) AND epoch BETWEEN 0 AND 253402300799
                THEN make_timestamp(epoch::BIGINT * 1000000) END,
           product_id, record ->> ['$[4]', '$[1]', '$[2]', '$[3]', '$[5]']
    FROM (SELECT *, TRY_CAST(record ->> 0 AS DOUBLE) AS epoch FROM landed_records)
    WHERE source = 'coinbase'
), flattened AS (
    SELECT source, symbol, event_ts, numbers[1] AS close_price,
           replace(close_price::VARCHAR, '.', '')::HUGEINT AS units
    FROM (SELECT *, [TRY_CAST(t AS DECIMAL(28, 12)) FOR t IN texts] AS numbers FROM named)
    WHERE length(symbol) <= 20 AND event_ts IS NOT NULL AND close_price IS NOT NULL
      AND list_count(texts) = list_count(numbers)
    QUALIFY row_number() OVER (PARTITION BY source, symbol, event_ts
                               ORDER BY fetched_at, close_price) = 1
), paired AS (
    SELECT split_part(b.symbol, '-', 1) AS base_symbol, a.source AS exchange_a,
           b.source AS exchange_b, a.close_price AS price_a, b.close_price AS price_b,
           (abs(a.units - b.units) * 200000000 // least(a.units, b.units) + 1) // 2 AS spread_pct,
           abs(price_a - price_b)::DECIMAL(28, 12) AS spread_abs,
           a.event_ts AS event_ts_a, b.event_ts AS event_ts_b,
           abs(date_diff('second', a.event_ts, b.event_ts)) AS ts_diff_seconds
    FROM flattened a JOIN flattened b
      ON regexp_replace(a.symbol, 'USDT$', '') = split_part(b.symbol, '-', 1)
    WHERE a.source = 'binance' AND b.source = 'coinbase' AND a.units > 0 AND b.units > 0
      AND abs(a.units - b.units) * 2000 >= least(a.units, b.units) AND ts_diff_seconds <= 60
)
SELECT * REPLACE ((spread_pct::BIGINT * 0.000001)::DECIMAL(10, 6) AS spread_pct,
                  ts_diff_seconds::DECIMAL(10, 2) AS ts_diff_seconds)
FROM paired WHERE spread_pct < 10000000000 AND length(base_symbol) <= 10
