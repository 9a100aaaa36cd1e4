WITH versions AS (
    SELECT symbol, event_ts, list(close_price ORDER BY fetched_at, source_row_id) AS seen
    FROM judged_raw WHERE exchange = 'coinbase' AND coalesce(reason, 'bad_number') = 'bad_number'
    GROUP BY ALL
)
SELECT symbol, sum(len(seen))::BIGINT AS fetched_rows, count(*) AS candles,
       count(*) FILTER (seen[1] <> seen[-1]) AS revised_candles,
       max(100 * abs(seen[-1] - seen[1])::DOUBLE / seen[1]) FILTER (seen[1] > 0) AS max_revision_pct
FROM versions GROUP BY symbol
