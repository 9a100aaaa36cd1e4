SELECT source,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS fetched_at,
       strftime(fetched_at, 'raw/coinbase/year=%Y/month=%m/day=%d/hour=%H') AS folder,
       product_id,
       TRY_CAST(TRY_CAST(record ->> 0 AS DECIMAL(19, 0)) AS BIGINT) AS "time",
       TRY_CAST(record ->> 1 AS DECIMAL(28, 12)) AS low,
       TRY_CAST(record ->> 2 AS DECIMAL(28, 12)) AS high,
       TRY_CAST(record ->> 3 AS DECIMAL(28, 12)) AS "open",
       TRY_CAST(record ->> 4 AS DECIMAL(28, 12)) AS "close",
       TRY_CAST(record ->> 5 AS DECIMAL(28, 12)) AS volume
FROM landed_records WHERE source = 'coinbase'
