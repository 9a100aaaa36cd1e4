SELECT exchange, event_ts::DATE AS event_date, count(*) AS price_rows,
       count(*) - count(DISTINCT (symbol, event_ts)) AS surplus_rows,
       count(*) FILTER (close_price <= 0) AS bad_close,
       count(*) FILTER (list_count([open_price, high_price, low_price, volume]) < 4) AS incomplete,
       count(*) FILTER (low_price > high_price OR open_price < low_price OR open_price > high_price
                        OR close_price < low_price OR close_price > high_price) AS bad_range,
       count(*) FILTER (volume < 0) AS negative_volume,
       count(*) FILTER (inserted_at > event_ts + INTERVAL 1 HOUR) AS late_rows
FROM prices GROUP BY ALL
