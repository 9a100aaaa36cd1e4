SELECT id, base_symbol, fetched_at, bid, ask, close_price AS candle_price,
       if(close_price > ask, 'binance', 'coinbase') AS buy_on,
       100 * if(close_price > ask, (close_price - ask)::DOUBLE / ask,
                (bid - close_price)::DOUBLE / close_price) AS edge_pct
FROM quotes q JOIN candles c
  ON q.symbol = c.base_symbol || 'USDT' AND c.event_ts = date_trunc('minute', q.fetched_at)
WHERE (close_price - ask) * 2000 >= ask OR (bid - close_price) * 2000 >= close_price
