WITH RECURSIVE valued(asset, hops, via_symbol, usd_price) USING KEY (asset) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT sold, min(hops) + 1, min(symbol), arg_min(rate * usd_price, symbol)
    FROM valued JOIN trades ON bought = asset
    WHERE sold NOT IN (SELECT asset FROM recurring.valued) GROUP BY sold
)
SELECT * FROM (SELECT DISTINCT sold AS asset FROM trades) LEFT JOIN valued USING (asset)
