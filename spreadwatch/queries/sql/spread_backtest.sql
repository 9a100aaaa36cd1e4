WITH RECURSIVE seen AS (
    SELECT t.base_symbol, t.event_ts, t.units AS a, c.units AS b, sign(a - b) AS side,
           abs(a - b) * 2000 >= least(a, b) AS is_wide
    FROM tickers t
    ASOF JOIN (SELECT *, event_ts + INTERVAL 60 SECOND AS closed_at FROM candles) c
      ON t.base_symbol = c.base_symbol AND t.event_ts >= c.closed_at
    WHERE t.event_ts < c.closed_at + INTERVAL 61 SECOND
), possible AS (
    SELECT *, (SELECT min(event_ts) FROM seen s
               WHERE s.base_symbol = o.base_symbol AND s.event_ts > o.event_ts
                 AND (s.side <> o.side OR s.event_ts >= o.event_ts + INTERVAL 1 HOUR)) AS closed_at
    FROM seen o WHERE is_wide
), held AS (
    (FROM possible QUALIFY row_number() OVER (PARTITION BY base_symbol ORDER BY event_ts) = 1)
    UNION ALL
    (SELECT p.* FROM held h JOIN possible p ON p.base_symbol = h.base_symbol AND p.event_ts > h.closed_at
     QUALIFY row_number() OVER (PARTITION BY p.base_symbol ORDER BY p.event_ts) = 1)
)
SELECT h.base_symbol, h.event_ts AS opened_at, if(h.side < 0, 'binance', 'coinbase') AS buy_on,
       h.closed_at,
       CASE WHEN s.side <> h.side THEN 'converged' WHEN s.side = h.side THEN 'timeout' ELSE 'open' END
           AS outcome,
       100 * h.side::DOUBLE * ((s.b - h.b) / h.b - (s.a - h.a) / h.a) AS return_pct
FROM held h LEFT JOIN seen s ON s.base_symbol = h.base_symbol AND s.event_ts = h.closed_at
