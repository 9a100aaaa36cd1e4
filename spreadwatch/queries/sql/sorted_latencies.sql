-- All the values whose quantiles approx_price_latency estimates.
SELECT (exchange, date_trunc('hour', inserted_at)) AS exchange_and_hour,
       list_sort(list((epoch_us(inserted_at) - epoch_us(event_ts)) / 1e6)) AS latencies
FROM prices WHERE inserted_at IS NOT NULL GROUP BY ALL
