WITH covered AS (
    SELECT DISTINCT symbol, date_trunc('minute', event_ts) AS m FROM prices WHERE exchange = 'coinbase'
)
SELECT symbol, earlier + INTERVAL 1 MINUTE AS gap_start, m - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', earlier, m) - 1 AS missing_minutes
FROM (SELECT *, lag(m) OVER (PARTITION BY symbol ORDER BY m) AS earlier FROM covered)
WHERE missing_minutes > 0
