-- Absolute and relative errors of the stored linear model.
WITH model AS (
    SELECT weights::DOUBLE[] AS theta FROM model_weights WHERE model_name = 'linear'
), errors AS (
    SELECT x, y, list_dot_product(x, (FROM model)) - y AS e
    FROM (
        SELECT [*COLUMNS('feature_')] AS x, response AS y
        FROM feature_rows
        WHERE isfinite(COLUMNS('feature_|response'))
    )
)
SELECT count(*) AS row_count, avg(e ^ 2) AS mse, sqrt(sum(e ^ 2)) AS residual_norm,
       sqrt(sum(e ^ 2)) / nullif(sqrt(sum(y ^ 2)), 0) AS relative_l2,
       sqrt(sum(e ^ 4)) / nullif(sqrt(sum(y ^ 4)), 0) AS relative_l2_of_squares
FROM errors
