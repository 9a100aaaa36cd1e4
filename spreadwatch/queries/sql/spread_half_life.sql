WITH gaps AS (
    SELECT base_symbol, slot_start, greatest(-0.01, least(0.01, ln(ratio))) AS gap FROM poll_slots
), fits AS (
    SELECT base_symbol, count(*) AS samples,
           CASE WHEN count(DISTINCT x.gap) > 1 THEN regr_slope(y.gap, x.gap) END AS slope,
           CASE WHEN count(DISTINCT x.gap) > 1 THEN regr_intercept(y.gap, x.gap) END AS intercept
    FROM gaps x JOIN gaps y USING (base_symbol)
    WHERE y.slot_start = x.slot_start + INTERVAL 5 MINUTE
    GROUP BY base_symbol HAVING count(*) >= 5
)
SELECT *, CASE WHEN slope > 0 AND slope < 1 THEN 5 * ln(0.5) / ln(slope) END AS half_life_minutes
FROM fits
