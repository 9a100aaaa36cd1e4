WITH amounts AS (
    SELECT id, side, price < 0 AS negative, replace(abs(price)::VARCHAR, '.', '')::HUGEINT AS units,
           (units + 49999999 + units // 100000000 % 2) // 100000000 AS steps
    FROM arbitrage_opportunities UNPIVOT (price FOR side IN (price_a, price_b))
), texts AS (
    SELECT id, side, format('${}{:,}.{:04d}', if(negative, '-', ''), (steps // 10000)::BIGINT,
                            (steps % 10000)::INT) AS shown
    FROM amounts
)
SELECT o.id, base_symbol AS symbol, a.shown AS price_a, b.shown AS price_b,
       format('{:.4f}%', round_even((spread_pct * 1000000)::BIGINT / 100, 0) / 10000) AS spread,
       round_even(ts_diff_seconds::DOUBLE, 0)::BIGINT::VARCHAR AS seconds, detected_at
FROM arbitrage_opportunities o
JOIN texts a ON a.id = o.id AND a.side = 'price_a'
JOIN texts b ON b.id = o.id AND b.side = 'price_b'
