WITH sides AS (
    SELECT *, (abs(units) + 49999999 + abs(units) // 100000000 % 2) // 100000000 AS steps,
           format('${}{:,}.{:04d}', if(units < 0, '-', ''), (steps // 10000)::BIGINT,
                  (steps % 10000)::INT) AS shown
    FROM newest
), board AS (
    SELECT base_symbol, a.shown AS binance, b.shown AS coinbase,
           CASE WHEN a.units > 0 AND b.units > 0 THEN least(a.units, b.units) END AS low,
           abs(a.units - b.units) * 1000000 AS gap,
           gap // low + (2 * (gap % low) + gap // low % 2 > low)::INT AS spread_steps
    FROM (FROM sides WHERE exchange = 'binance') a
    FULL JOIN (FROM sides WHERE exchange = 'coinbase') b USING (base_symbol)
)
SELECT base_symbol AS symbol, binance, coinbase,
       (spread_steps // 10000) || '.' || lpad((spread_steps % 10000)::VARCHAR, 4, '0') || '%' AS spread
FROM board
