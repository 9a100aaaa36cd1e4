-- What export_listed_symbols reads back, apart from the spelling of the payload.
WITH listed AS (SELECT unnest(['BTC', 'ETH', 'SOL', 'ADA', 'DOGE']) AS coin),
calls AS (
    SELECT * FROM judged_responses
    WHERE source = 'binance' OR product_id IN (SELECT coin || '-USD' FROM listed)
), elements AS (
    SELECT *, unnest(json_extract(TRY_CAST(body AS JSON), '$[*]')) AS record
    FROM calls WHERE reason IS NULL
)
SELECT source, record ->> '$.symbol' AS symbol, fetched_at, record AS payload
FROM elements WHERE source = 'binance' AND symbol IN (SELECT coin || 'USDT' FROM listed)
UNION ALL
SELECT source, product_id, fetched_at,
       json_object('product_id', product_id, 'time', record[0], 'low', record[1], 'high', record[2],
                   'open', record[3], 'close', record[4], 'volume', record[5])
FROM elements
WHERE source = 'coinbase'
  AND poll_id NOT IN (SELECT poll_id FROM calls WHERE source = 'coinbase' AND effect = 'aborted')
