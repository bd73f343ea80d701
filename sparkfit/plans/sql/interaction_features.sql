-- Pairwise products, squares and cubes of the first three features.
SELECT row_id,
       a * b AS feature_0_x_feature_1, a * c AS feature_0_x_feature_2,
       b * c AS feature_1_x_feature_2,
       a * a AS feature_0_pow2, a * a * a AS feature_0_pow3,
       b * b AS feature_1_pow2, b * b * b AS feature_1_pow3,
       c * c AS feature_2_pow2, c * c * c AS feature_2_pow3
FROM (SELECT row_id, feature_0 AS a, feature_1 AS b, feature_2 AS c FROM feature_rows)
