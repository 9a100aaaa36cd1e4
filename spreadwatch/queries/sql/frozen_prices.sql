WITH marked AS (
    SELECT *, close_price <> lag(close_price) OVER in_order
              OR event_ts > lag(event_ts) OVER in_order + INTERVAL 15 MINUTE AS moved
    FROM closes WINDOW in_order AS (PARTITION BY exchange, symbol ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY exchange, symbol ORDER BY event_ts) AS spell
    FROM marked
)
SELECT exchange, symbol, close_price, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*) AS price_rows
FROM numbered GROUP BY exchange, symbol, spell, close_price
HAVING count(*) >= 4 AND max(event_ts) >= min(event_ts) + INTERVAL 15 MINUTE
