WITH RECURSIVE routes AS (
    SELECT sold AS asset, bought AS held, rate AS amount, 1 AS steps FROM trades WHERE sold <> 'USD'
    UNION ALL
    SELECT asset, bought, amount * rate, steps + 1
    FROM routes JOIN trades ON sold = held WHERE held <> 'USD' AND steps < 4
)
SELECT asset, max(amount) AS best_usd, max(amount) FILTER (steps = 1) AS direct_usd
FROM routes WHERE held = 'USD' GROUP BY asset
