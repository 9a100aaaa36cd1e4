-- What product_clusters returns, apart from the cluster.
SELECT symbol, avg(ln(close_price::DOUBLE * volume)) AS log_turnover,
       ln(0.000001 + avg((high_price - low_price)::DOUBLE / close_price)) AS log_range
FROM prices
WHERE exchange = 'coinbase' AND volume > 0 AND low_price > 0
  AND close_price BETWEEN low_price AND high_price
GROUP BY symbol
