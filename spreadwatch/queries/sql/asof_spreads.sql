SELECT t.base_symbol, t.event_ts, t.close_price AS ticker_price, c.event_ts AS candle_ts,
       c.close_price AS candle_price,
       (epoch_us(t.event_ts) - epoch_us(c.closed_at)) // 1000000 AS age_seconds,
       100 * (t.units - c.units) / least(t.units, c.units) AS signed_spread_pct
FROM tickers t
ASOF LEFT JOIN (SELECT *, event_ts + INTERVAL 60 SECOND AS closed_at FROM candles) c
  ON t.base_symbol = c.base_symbol AND t.event_ts >= c.closed_at
