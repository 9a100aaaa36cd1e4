WITH symbols AS (
    SELECT exchange, symbol, base_symbol, count(*) AS price_rows, min(event_ts) AS first_ts,
           max(event_ts) AS last_ts
    FROM coins GROUP BY ALL
)
SELECT s.*,
       count(*) FILTER (o.exchange = s.exchange AND o.symbol <> s.symbol) AS sibling_symbols,
       count(*) FILTER (o.exchange <> s.exchange) AS counterpart_symbols
FROM symbols s LEFT JOIN symbols o ON o.base_symbol = s.base_symbol GROUP BY ALL
