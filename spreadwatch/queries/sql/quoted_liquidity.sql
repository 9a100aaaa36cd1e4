WITH sized AS (
    SELECT *, 20000 * (ask - bid)::DOUBLE / (ask + bid) AS width
    FROM quotes WHERE bid_quantity >= 0 AND ask_quantity >= 0
    QUALIFY id = min(id) OVER (PARTITION BY symbol, fetched_at)
)
SELECT symbol, date_trunc('hour', fetched_at) AS hour_start, count(*) AS quotes,
       avg(width) AS mean_width_bps, max(width) AS max_width_bps,
       avg(bid::DOUBLE * bid_quantity + ask::DOUBLE * ask_quantity) AS mean_depth
FROM sized GROUP BY ALL
