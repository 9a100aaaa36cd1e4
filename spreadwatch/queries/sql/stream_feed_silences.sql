SELECT exchange, symbol, fetched_at AS last_seen,
       lead(fetched_at) OVER (PARTITION BY exchange, symbol ORDER BY fetched_at) AS resumed_at
FROM prices
QUALIFY coalesce(resumed_at, max(fetched_at) OVER ()) > last_seen + INTERVAL 15 MINUTE
