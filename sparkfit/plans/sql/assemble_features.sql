-- Labelled rows without null or NaN, as 32-bit vectors that end in 1.
SELECT row_id, list_append(x, 1)::FLOAT[] AS features, target
FROM (SELECT row_id, target, [*COLUMNS('feature_')] AS x FROM feature_rows)
WHERE target IS NOT NULL AND len([value FOR value IN x IF NOT isnan(value)]) = 20
