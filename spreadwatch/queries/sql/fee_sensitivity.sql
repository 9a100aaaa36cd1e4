WITH deals AS (
    SELECT base_symbol, if(close_price > ask, ask, close_price) AS paid,
           if(close_price > ask, close_price, bid) AS received,
           if(close_price > ask, ask_quantity, bid_quantity) AS quantity
    FROM (FROM quotes QUALIFY id = min(id) OVER (PARTITION BY symbol, fetched_at)) q
    JOIN candles c
      ON q.symbol = c.base_symbol || 'USDT' AND c.event_ts = date_trunc('minute', q.fetched_at)
    WHERE close_price NOT BETWEEN bid AND ask
), charged AS (
    SELECT *, received * (10000 - fee_bps) - paid * (10000 + fee_bps) AS margin
    FROM deals, unnest([0, 1, 2, 5, 10, 25]) fees(fee_bps) WHERE quantity > 0
)
SELECT base_symbol, fee_bps, count(*) AS deals, count(*) FILTER (margin > 0) AS paying_deals,
       coalesce(sum(margin::DOUBLE * quantity) FILTER (margin > 0), 0) / 10000 AS profit_usd
FROM charged GROUP BY ALL
