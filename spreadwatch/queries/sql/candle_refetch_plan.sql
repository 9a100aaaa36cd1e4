WITH covered AS (
    SELECT DISTINCT symbol, date_trunc('minute', event_ts) AS m FROM prices WHERE exchange = 'coinbase'
), expected AS (
    SELECT symbol, unnest(range(min(m), max(m), INTERVAL 1 MINUTE)) AS m FROM covered GROUP BY symbol
)
SELECT symbol, min(m) AS request_start, max(m) AS request_end, count(*) AS missing_minutes
FROM expected ANTI JOIN covered USING (symbol, m)
GROUP BY symbol, floor(epoch(m) / (300 * 60))
