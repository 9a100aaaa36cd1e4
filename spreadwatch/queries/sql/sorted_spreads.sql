-- All the values whose quantiles approx_spread_quantiles estimates.
SELECT base_symbol, list_sort(list(100 * gap / lower_units)) AS spreads FROM pairs GROUP BY ALL
