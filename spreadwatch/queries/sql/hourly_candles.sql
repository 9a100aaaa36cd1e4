WITH chosen AS (
    SELECT *, if(volume > 0, volume, 0) AS traded
    FROM prices WHERE exchange = 'coinbase' AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, event_ts ORDER BY fetched_at, source_row_id,
        close_price, open_price, high_price, low_price, volume, inserted_at) = 1
)
SELECT symbol, date_trunc('hour', event_ts) AS hour_start,
       arg_min(coalesce(open_price, close_price), event_ts) AS open_price,
       max(coalesce(high_price, close_price)) AS high_price,
       min(coalesce(low_price, close_price)) AS low_price,
       arg_max(close_price, event_ts) AS close_price, sum(traded) AS volume, count(*) AS candles,
       sum(close_price::DOUBLE * traded) / nullif(sum(traded), 0) AS vwap
FROM chosen GROUP BY symbol, hour_start
