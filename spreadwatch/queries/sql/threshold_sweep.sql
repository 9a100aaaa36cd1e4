WITH settings AS (
    SELECT tolerance_seconds, unnest([1, 5, 10, 50, 100]) AS basis_points
    FROM unnest([5, 30, 60, 120]) t(tolerance_seconds)
)
SELECT tolerance_seconds, (basis_points * 0.01)::DECIMAL(4, 2) AS threshold_pct, count(gap) AS pairs,
       count(*) FILTER (gap * 10000 >= lower_units * basis_points) AS flagged_pairs,
       count(DISTINCT base_symbol) FILTER (gap * 10000 >= lower_units * basis_points) AS flagged_coins
FROM settings LEFT JOIN wide_pairs ON ts_diff_seconds <= tolerance_seconds
GROUP BY ALL
