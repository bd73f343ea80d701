-- Negated gradients of the squared and the logistic loss at the stored linear model's score.
SELECT row_id, score, response - score AS squared_residual,
       target - 1 / (1 + exp(-score)) AS logistic_residual
FROM (
    SELECT row_id, response, target, list_dot_product(
        x, (SELECT weights::DOUBLE[] FROM model_weights WHERE model_name = 'linear')
    ) AS score
    FROM (
        SELECT row_id, response, target, [*COLUMNS('feature_')] AS x
        FROM feature_rows
        WHERE isfinite(COLUMNS('feature_|response'))
    )
)
