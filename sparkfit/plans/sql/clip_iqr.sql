-- Features clamped to 1.5 interquartile ranges beyond the labelled rows' nearest-rank quartiles.
WITH cells AS (
    SELECT row_id, target, unnest(x) AS value, unnest(range(20)) AS place
    FROM (SELECT row_id, target, [*COLUMNS('feature_')] AS x FROM feature_rows)
), sorted AS (
    SELECT place, list(value ORDER BY value) AS s
    FROM cells
    WHERE target IS NOT NULL AND isfinite(value)
    GROUP BY place
), bounds AS (
    SELECT place,
           s[floor((len(s) - 1) * 0.25 + 0.5)::INT + 1] AS q1,
           s[floor((len(s) - 1) * 0.75 + 0.5)::INT + 1] AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM sorted
), marked AS (
    SELECT *, NOT isnan(value) AND (value < low OR value > high) AS outside
    FROM cells LEFT JOIN bounds USING (place)
), clamped AS (
    SELECT row_id, list(IF(outside, IF(value < low, low, high), value) ORDER BY place) AS v,
           (count(*) FILTER (outside))::INT AS clipped
    FROM marked
    GROUP BY row_id
)
SELECT row_id,
       v[1] AS feature_0, v[2] AS feature_1, v[3] AS feature_2, v[4] AS feature_3,
       v[5] AS feature_4, v[6] AS feature_5, v[7] AS feature_6, v[8] AS feature_7,
       v[9] AS feature_8, v[10] AS feature_9, v[11] AS feature_10, v[12] AS feature_11,
       v[13] AS feature_12, v[14] AS feature_13, v[15] AS feature_14, v[16] AS feature_15,
       v[17] AS feature_16, v[18] AS feature_17, v[19] AS feature_18, v[20] AS feature_19,
       clipped
FROM clamped
