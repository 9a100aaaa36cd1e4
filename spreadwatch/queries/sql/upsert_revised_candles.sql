WITH candidates AS (
    SELECT symbol, event_ts, open_price, high_price, low_price, close_price, volume, fetched_at,
           source_row_id
    FROM judged_raw WHERE exchange = 'coinbase' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, event_ts
                               ORDER BY fetched_at DESC, source_row_id DESC) = 1
), known AS (
    SELECT symbol, event_ts, max(fetched_at) AS last_fetch
    FROM prices WHERE exchange = 'coinbase' GROUP BY ALL
)
SELECT candidates.*, CASE WHEN last_fetch IS NULL THEN 'insert' ELSE 'update' END AS action
FROM candidates LEFT JOIN known USING (symbol, event_ts)
WHERE last_fetch IS NULL OR fetched_at > last_fetch
