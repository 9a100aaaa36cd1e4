-- Views that the other statements in this folder build on. Each statement runs behind this text.
WITH
clock AS (SELECT TIMESTAMP '2024-01-02 06:00:00' AS as_of),

-- Prices with their coin. units is the close as a whole number, for exact comparisons.
coins AS (
    SELECT *,
           CASE exchange WHEN 'binance' THEN regexp_replace(symbol, 'USDT$', '')
                         WHEN 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol,
           replace(close_price::VARCHAR, '.', '')::HUGEINT AS units
    FROM prices
),
newest AS (
    SELECT * FROM coins
    QUALIFY row_number() OVER (PARTITION BY base_symbol, exchange
        ORDER BY event_ts DESC, symbol, fetched_at, source_row_id, close_price) = 1
),
closes AS (
    SELECT exchange, symbol, event_ts, close_price, units, close_price::DOUBLE AS price
    FROM coins WHERE close_price > 0
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, event_ts
        ORDER BY fetched_at, source_row_id, close_price) = 1
),
tickers AS (
    SELECT *, regexp_replace(symbol, 'USDT$', '') AS base_symbol
    FROM closes WHERE exchange = 'binance' AND symbol LIKE '%USDT'
),
candles AS (
    SELECT *, regexp_replace(symbol, '-USD$', '') AS base_symbol
    FROM closes WHERE exchange = 'coinbase' AND symbol LIKE '%-USD'
),
poll_slots AS (
    SELECT base_symbol, slot_start, t.price / c.price AS ratio,
           abs(t.units - c.units) AS gap, least(t.units, c.units) AS lower_units
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS slot_start FROM tickers
          QUALIFY event_ts = max(event_ts) OVER (PARTITION BY base_symbol, slot_start)) t
    JOIN candles c USING (base_symbol) WHERE c.event_ts = date_trunc('minute', t.event_ts)
),
candle_returns AS (
    SELECT later.symbol, later.event_ts,
           greatest(-0.01, least(0.01, ln(later.price / earlier.price))) AS log_return
    FROM closes later JOIN closes earlier USING (exchange, symbol)
    WHERE exchange = 'coinbase' AND earlier.event_ts = later.event_ts - INTERVAL 60 SECOND
),
products AS (
    SELECT *, split_part(symbol, '-', 1) AS base, split_part(symbol, '-', 2) AS quote
    FROM closes
    WHERE exchange = 'coinbase' AND len(string_split(symbol, '-')) = 2
      AND base <> quote AND base <> '' AND quote <> ''
),
trades AS (
    WITH rates AS (
        SELECT symbol, base, quote, arg_max(price, event_ts) AS rate FROM products GROUP BY ALL
    )
    SELECT symbol, base AS sold, quote AS bought, rate FROM rates
    UNION ALL
    SELECT symbol, quote, base, 1 / rate FROM rates
),

-- Tickers (a) and candles (b) of one coin. The spread is 100 * gap / lower_units.
wide_pairs AS (
    SELECT base_symbol, a.symbol AS symbol_a, b.symbol AS symbol_b,
           a.exchange AS exchange_a, b.exchange AS exchange_b,
           a.event_ts AS event_ts_a, b.event_ts AS event_ts_b,
           a.close_price AS price_a, b.close_price AS price_b,
           a.inserted_at AS inserted_at_a, b.inserted_at AS inserted_at_b,
           TRY_CAST(abs(date_diff('second', a.event_ts, b.event_ts)) AS DECIMAL(10, 2))
               AS ts_diff_seconds,
           abs(a.units - b.units) AS gap, least(a.units, b.units) AS lower_units,
           abs(price_a - price_b)::DECIMAL(28, 12) AS spread_abs,
           TRY_CAST(TRY_CAST((gap * 200000000 // lower_units + 1) // 2 AS DECIMAL(18, 0)) * 0.000001
                    AS DECIMAL(10, 6)) AS spread_pct
    FROM coins a JOIN coins b USING (base_symbol)
    WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
      AND a.close_price > 0 AND b.close_price > 0
      AND abs(date_diff('second', a.event_ts, b.event_ts)) <= 120
),
pairs AS (SELECT * FROM wide_pairs WHERE ts_diff_seconds <= 60),
unrecorded_pairs AS (
    SELECT * FROM pairs
    ANTI JOIN arbitrage_opportunities
        USING (base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b)
    WHERE spread_pct IS NOT NULL AND length(base_symbol) <= 10
),

-- Responses with their records and the reason for a failure. Here and in raw_documents, long
-- numbers are quoted first, because DuckDB would read them as doubles.
judged_responses AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_status'
                WHEN status >= 400 THEN 'http_error'
                WHEN records IS NULL THEN 'bad_body'
                WHEN source = 'coinbase'
                     AND len([r FOR r IN records IF coalesce(json_array_length(r), 0) < 6]) > 0
                    THEN 'short_candle' END AS reason,
           CASE WHEN source = 'coinbase' AND reason = 'http_error' THEN 'skipped'
                WHEN reason IS NOT NULL THEN 'aborted' END AS effect
    FROM (
        SELECT *, TRY_CAST(regexp_replace(body, '([\[,:])(-?\d+\.\d{9,}\b)', '\1"\2"', 'g') AS JSON) AS doc,
               CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS records
        FROM responses WHERE source IN ('binance', 'coinbase')
    )
),
landed_records AS (
    SELECT source, fetched_at, product_id, unnest(records) AS record
    FROM judged_responses
    WHERE reason IS NULL AND (source = 'binance' OR poll_id NOT IN (
        SELECT poll_id FROM judged_responses WHERE source = 'coinbase' AND effect = 'aborted'))
),

-- The lines of data files with their envelope and the reason for a rejection.
judged_lines AS (
    SELECT file_name, line_no, line, doc ->> '$.source' AS source, doc -> '$.payload' AS payload,
           TRY_CAST(regexp_extract(doc ->> '$.fetched_at',
               '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1)
               AS TIMESTAMP) AS fetched_at,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN json_type(doc, '$.source') IS DISTINCT FROM 'VARCHAR' OR length(source) > 20
                    THEN 'bad_source'
                WHEN fetched_at IS NULL THEN 'bad_fetched_at'
                WHEN NOT json_exists(doc, '$.payload') THEN 'no_payload'
                WHEN length(file_name) > 500 THEN 'long_file_name' END AS reason
    FROM (SELECT *, TRY_CAST(line AS JSON) AS doc FROM landing_lines)
    WHERE file_name LIKE 'raw/%' AND file_name LIKE '%.jsonl' AND trim(line, ' ') <> ''
),
load_triggers AS (
    SELECT * FROM file_events
    WHERE event_name LIKE 'ObjectCreated:%' AND file_name LIKE 'raw/%' AND file_name LIKE '%.jsonl'
),

-- Raw rows with their price columns and the reason for a rejection.
raw_documents AS (
    SELECT *, TRY_CAST(regexp_replace(payload, '(:)(-?\d+\.\d{9,}\b)', '\1"\2"', 'g') AS JSON) AS doc
    FROM market_ticks_raw
),
judged_raw AS (
    WITH named AS (
        SELECT *, doc -> '$.symbol' AS name, fetched_at AS event_ts,
               doc ->> ['$.openPrice', '$.highPrice', '$.lowPrice', '$.lastPrice', '$.volume'] AS texts
        FROM raw_documents WHERE source = 'binance'
        UNION ALL
        SELECT * EXCLUDE (epoch), doc -> '$.product_id',
               CASE WHEN epoch = floor(epoch) AND epoch BETWEEN 0 AND 253402300799
                    THEN make_timestamp(epoch::BIGINT * 1000000) END,
               doc ->> ['$.open', '$.high', '$.low', '$.close', '$.volume']
        FROM (SELECT *, TRY_CAST(doc ->> '$.time' AS DOUBLE) AS epoch FROM raw_documents)
        WHERE source = 'coinbase'
    )
    SELECT id AS source_row_id, source AS exchange, fetched_at, s3_file_name, ingested_at, event_ts,
           name ->> '$' AS symbol, numbers[1] AS open_price, numbers[2] AS high_price,
           numbers[3] AS low_price, numbers[4] AS close_price, numbers[5] AS volume,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN json_type(name) IS DISTINCT FROM 'VARCHAR' OR length(symbol) > 20
                    THEN 'bad_symbol'
                WHEN event_ts IS NULL THEN 'bad_time'
                WHEN close_price IS NULL THEN 'bad_close'
                WHEN list_count(texts) > list_count(numbers) THEN 'bad_number' END AS reason
    FROM (SELECT *, [TRY_CAST(t AS DECIMAL(28, 12)) FOR t IN texts] AS numbers FROM named)
),
unstored_prices AS (
    SELECT * FROM judged_raw ANTI JOIN prices USING (symbol, exchange, event_ts)
    WHERE reason IS NULL
),
quotes AS (
    SELECT id, fetched_at, doc ->> '$.symbol' AS symbol,
           TRY_CAST(doc ->> '$.bidPrice' AS DECIMAL(28, 12)) AS bid,
           TRY_CAST(doc ->> '$.askPrice' AS DECIMAL(28, 12)) AS ask,
           TRY_CAST(doc ->> '$.bidQty' AS DECIMAL(28, 12)) AS bid_quantity,
           TRY_CAST(doc ->> '$.askQty' AS DECIMAL(28, 12)) AS ask_quantity
    FROM raw_documents
    WHERE source = 'binance' AND json_type(doc, '$.symbol') = 'VARCHAR' AND 0 < bid AND bid <= ask
)
