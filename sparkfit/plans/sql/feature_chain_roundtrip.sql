-- Two features filled, clamped and multiplied, with the product centred on its labelled mean.
WITH cells AS (
    SELECT row_id, target IS NOT NULL AS fits, unnest([feature_1, feature_2]) AS value,
           unnest([1, 2]) AS place
    FROM feature_rows
), filled AS (
    SELECT row_id, fits, place, coalesce(
        value, median(value) FILTER (fits AND isfinite(value)) OVER (PARTITION BY place)
    ) AS value
    FROM cells
), bounds AS (
    SELECT place,
           list(value ORDER BY value)[floor((count(*) - 1) * 0.25 + 0.5)::INT + 1] AS q1,
           list(value ORDER BY value)[floor((count(*) - 1) * 0.75 + 0.5)::INT + 1] AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM filled
    WHERE fits AND isfinite(value)
    GROUP BY place
), clamped AS (
    SELECT row_id, fits, list(CASE
        WHEN value < low THEN low WHEN value > high AND NOT isnan(value) THEN high ELSE value
    END ORDER BY place) AS v
    FROM filled LEFT JOIN bounds USING (place)
    GROUP BY row_id, fits
)
SELECT row_id, v[1] AS feature_1, v[2] AS feature_2, product AS feature_1_x_feature_2,
       v[1] * v[1] AS feature_1_pow2, v[2] * v[2] AS feature_2_pow2,
       product - avg(product) FILTER (fits AND isfinite(product)) OVER () AS product_centered
FROM (SELECT *, v[1] * v[2] AS product FROM clamped)
