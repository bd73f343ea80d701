-- Features with nulls filled by the labelled rows' medians, and flags for what was missing.
WITH cells AS (
    SELECT row_id, target, unnest(x) AS value, unnest(range(20)) AS place
    FROM (SELECT row_id, target, [*COLUMNS('feature_')] AS x FROM feature_rows)
), fills AS (
    SELECT place, median(value) FILTER (target IS NOT NULL AND isfinite(value)) AS fill
    FROM cells
    GROUP BY place
), filled AS (
    SELECT row_id, list(coalesce(value, fill) ORDER BY place) AS v,
           list(value IS NULL ORDER BY place) AS m
    FROM cells JOIN fills USING (place)
    GROUP BY row_id
)
SELECT row_id,
       v[1] AS feature_0, v[2] AS feature_1, v[3] AS feature_2, v[4] AS feature_3,
       v[5] AS feature_4, v[6] AS feature_5, v[7] AS feature_6, v[8] AS feature_7,
       v[9] AS feature_8, v[10] AS feature_9, v[11] AS feature_10, v[12] AS feature_11,
       v[13] AS feature_12, v[14] AS feature_13, v[15] AS feature_14, v[16] AS feature_15,
       v[17] AS feature_16, v[18] AS feature_17, v[19] AS feature_18, v[20] AS feature_19,
       m[1] AS feature_0_was_missing, m[2] AS feature_1_was_missing, m[3] AS feature_2_was_missing,
       m[4] AS feature_3_was_missing, m[5] AS feature_4_was_missing, m[6] AS feature_5_was_missing,
       m[7] AS feature_6_was_missing, m[8] AS feature_7_was_missing, m[9] AS feature_8_was_missing,
       m[10] AS feature_9_was_missing, m[11] AS feature_10_was_missing,
       m[12] AS feature_11_was_missing, m[13] AS feature_12_was_missing,
       m[14] AS feature_13_was_missing, m[15] AS feature_14_was_missing,
       m[16] AS feature_15_was_missing, m[17] AS feature_16_was_missing,
       m[18] AS feature_17_was_missing, m[19] AS feature_18_was_missing,
       m[20] AS feature_19_was_missing
FROM filled
