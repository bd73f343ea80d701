-- Features ranked by the strength of their correlation with the class.
WITH cells AS (
    SELECT row_id, target, unnest(x) AS value, unnest(range(20)) AS place
    FROM (SELECT row_id, target, [*COLUMNS('feature_')] AS x FROM feature_rows)
), correlations AS (
    SELECT place, count(*) FILTER (isfinite(value) AND target IS NOT NULL) AS pair_rows,
           nullif(corr(value, target) FILTER (isfinite(value)), 'nan') AS correlation
    FROM cells
    GROUP BY place
)
SELECT 'feature_' || place AS feature, pair_rows, correlation,
       (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, place))::INT AS rank,
       rank <= 5 AS selected
FROM correlations
