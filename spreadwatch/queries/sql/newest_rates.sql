-- The rates by which the loops of arbitrage_cycles can be retraced.
SELECT exchange || ':' || symbol AS market, arg_max(price, event_ts) AS rate FROM closes GROUP BY ALL
