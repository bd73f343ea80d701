-- Every feature row's path down the stored tree.
WITH RECURSIVE nodes AS (
    SELECT w[i + 1]::INT AS node, w[i + 2]::INT AS place, w[i + 3]::DOUBLE AS threshold,
           w[i + 4]::INT AS class
    FROM (
        SELECT weights AS w, unnest(range(0, len(weights), 4)) AS i
        FROM model_weights
        WHERE model_name = 'tree'
    )
), walk AS (
    SELECT row_id, [*COLUMNS('feature_')] AS x, 1 AS node, []::INT[] AS above FROM feature_rows
    UNION ALL
    SELECT row_id, x, 2 * node + IF(x[place + 1] <= threshold, 0, 1), list_append(above, node)
    FROM walk JOIN nodes USING (node)
    WHERE place >= 0
)
SELECT row_id, list_append(above, node) AS path, node AS leaf, class AS prediction
FROM walk JOIN nodes USING (node)
WHERE place < 0
