SELECT base_symbol AS symbol, a.close_price AS binance, b.close_price AS coinbase,
       CASE WHEN binance > 0 AND coinbase > 0
            THEN 100 * abs(binance - coinbase)::DOUBLE / least(binance, coinbase) END AS spread_pct
FROM (FROM newest WHERE exchange = 'binance') a
FULL JOIN (FROM newest WHERE exchange = 'coinbase') b USING (base_symbol)
