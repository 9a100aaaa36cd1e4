WITH RECURSIVE numbered AS (
    SELECT id, base_symbol, detected_at, spread_pct,
           row_number() OVER (PARTITION BY base_symbol ORDER BY detected_at, id) AS n
    FROM arbitrage_opportunities WHERE detected_at IS NOT NULL
), alerts AS (
    SELECT base_symbol, n, detected_at AS alerted_at, 0::BIGINT AS suppressed_before
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT base_symbol, min(d.n), min(detected_at), min(d.n - a.n) - 1
    FROM alerts a JOIN numbered d USING (base_symbol)
    WHERE detected_at >= alerted_at + INTERVAL 30 MINUTE GROUP BY base_symbol
)
SELECT id, base_symbol, detected_at, spread_pct, suppressed_before
FROM alerts JOIN numbered USING (base_symbol, n)
