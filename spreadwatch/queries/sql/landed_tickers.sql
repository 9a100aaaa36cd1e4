-- What ingest_tickers reads back, apart from the spelling of the payload.
SELECT source,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS fetched_at,
       strftime(fetched_at, 'raw/binance/year=%Y/month=%m/day=%d/hour=%H') AS folder,
       if(json_type(record, '$.symbol') = 'VARCHAR', record ->> '$.symbol', NULL) AS symbol,
       if(json_type(record, '$.lastPrice') = 'VARCHAR', record ->> '$.lastPrice', NULL) AS last_price,
       record AS payload
FROM (
    SELECT source, fetched_at, unnest(json_extract(TRY_CAST(body AS JSON), '$[*]')) AS record
    FROM judged_responses WHERE source = 'binance' AND reason IS NULL
)
