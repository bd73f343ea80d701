-- The stored tree's class on a mesh of the first two features, with the others at their means.
WITH RECURSIVE nodes AS (
    SELECT w[i + 1]::INT AS node, w[i + 2]::INT AS place, w[i + 3]::DOUBLE AS threshold,
           w[i + 4]::INT AS class
    FROM (
        SELECT weights AS w, unnest(range(0, len(weights), 4)) AS i
        FROM model_weights
        WHERE model_name = 'tree'
    )
), summary AS (
    SELECT place, min(value) - 1 AS low, max(value) + 1 AS high, avg(value) AS mean
    FROM (
        SELECT unnest([IF(isfinite(v), v, NULL) FOR v IN x]) AS value, unnest(range(20)) AS place
        FROM (SELECT [*COLUMNS('feature_')] AS x FROM feature_rows)
    )
    GROUP BY place
), ticks AS (
    SELECT place, tick::INT AS tick, low + 0.1::DOUBLE * tick AS value
    FROM (
        SELECT *, unnest(range(((high - low) * 10)::INT + 2)) AS tick FROM summary WHERE place < 2
    )
    WHERE value < high
), walk AS (
    SELECT a.tick AS i, b.tick AS j, 1 AS node,
           [a.value, b.value]
               || (SELECT list(mean ORDER BY place) FROM summary WHERE place > 1) AS x
    FROM ticks a JOIN ticks b ON b.place = a.place + 1
    UNION ALL
    SELECT i, j, 2 * node + IF(x[place + 1] <= threshold, 0, 1), x
    FROM walk JOIN nodes USING (node)
    WHERE place >= 0
)
SELECT i, j, x[1] AS feature_0, x[2] AS feature_1, class AS prediction
FROM walk JOIN nodes USING (node)
WHERE place < 0
