-- The ridge objective and its gradient at the stored weights, with the penalty 0.001.
WITH model AS (
    SELECT weights::DOUBLE[] AS theta FROM model_weights WHERE model_name = 'linear'
), errors AS (
    SELECT x, y, list_dot_product(x, (FROM model)) - y AS e
    FROM (
        SELECT [*COLUMNS('feature_')] AS x, response AS y
        FROM feature_rows
        WHERE isfinite(COLUMNS('feature_|response'))
    )
), terms AS (
    SELECT unnest(theta) AS weight, unnest(range(20)) AS place FROM model
), slopes AS (
    SELECT place, 2 * avg(e * value) AS slope
    FROM (SELECT e, unnest(x) AS value, unnest(range(20)) AS place FROM errors)
    GROUP BY place
)
SELECT 'feature_' || place AS feature, weight, slope + 0.002 * weight AS gradient,
       (SELECT avg(e ^ 2) FROM errors) + 0.001 * sum(weight ^ 2) OVER () AS objective,
       (SELECT sqrt(sum(e ^ 2)) / count(*) FROM errors)
           + 0.001 * sqrt(sum(weight ^ 2) OVER ()) AS norm_loss
FROM terms LEFT JOIN slopes USING (place)
