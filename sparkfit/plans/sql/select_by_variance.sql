-- Each feature's sample variance, and whether it is above 0.01.
WITH cells AS (
    SELECT row_id, target, unnest(x) AS value, unnest(range(20)) AS place
    FROM (SELECT row_id, target, [*COLUMNS('feature_')] AS x FROM feature_rows)
)
SELECT 'feature_' || place AS feature, count(finite) AS finite_rows,
       IF(count(finite) > 1 AND min(finite) = max(finite), 0, var_samp(finite)) AS variance,
       coalesce(variance > 0.01, FALSE) AS selected
FROM (SELECT place, IF(isfinite(value), value, NULL) AS finite FROM cells)
GROUP BY place
