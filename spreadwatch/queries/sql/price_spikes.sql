WITH surrounded AS (
    SELECT *, list_sort(list(close_price) OVER (PARTITION BY exchange, symbol ORDER BY event_ts
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS neighbours
    FROM closes
)
SELECT exchange, symbol, event_ts, close_price,
       neighbours[(len(neighbours) + 1) // 2] AS neighbour_median,
       100 * (close_price - neighbour_median)::DOUBLE / neighbour_median AS deviation_pct
FROM surrounded
WHERE len(neighbours) >= 4 AND abs(close_price - neighbour_median) * 20 > neighbour_median
