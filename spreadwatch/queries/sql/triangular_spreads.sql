WITH triangles AS (
    SELECT x.base AS base_symbol, x.quote AS via_symbol, x.event_ts, d.close_price AS direct_price,
           x.price * v.price AS implied_price,
           100 * abs(d.price - implied_price) / least(d.price, implied_price) AS spread_pct,
           TRY(d.units * 1000000000000) AS direct_units, TRY(x.units * v.units) AS implied_units
    FROM products x
    JOIN products v ON v.event_ts = x.event_ts AND v.symbol = x.quote || '-USD'
    JOIN products d ON d.event_ts = x.event_ts AND d.symbol = x.base || '-USD'
)
SELECT * EXCLUDE (direct_units, implied_units) FROM triangles
WHERE coalesce(TRY(abs(direct_units - implied_units) * 2000 >= least(direct_units, implied_units)),
               spread_pct >= 0.05)
