-- Labelled rows, Gini impurity and gain at every node of the stored tree.
WITH RECURSIVE nodes AS (
    SELECT w[i + 1]::INT AS node, w[i + 2]::INT AS place, w[i + 3]::DOUBLE AS threshold,
           w[i + 4]::INT AS class
    FROM (
        SELECT weights AS w, unnest(range(0, len(weights), 4)) AS i
        FROM model_weights
        WHERE model_name = 'tree'
    )
), walk AS (
    SELECT target, [*COLUMNS('feature_')] AS x, 1 AS node FROM feature_rows WHERE target IS NOT NULL
    UNION ALL
    SELECT target, x, 2 * node + IF(x[place + 1] <= threshold, 0, 1)
    FROM walk JOIN nodes USING (node)
    WHERE place >= 0
), mix AS (
    SELECT node, place, count(target) AS n, count(*) FILTER (target = 1) AS k,
           2 * k * (n - k) / nullif(n * n, 0) AS gini, coalesce(n * gini, 0) AS total
    FROM nodes LEFT JOIN walk USING (node)
    GROUP BY node, place
), children AS (
    SELECT node // 2 AS node, sum(total) AS below FROM mix GROUP BY 1
)
SELECT node, IF(place < 0, NULL, 'feature_' || place) AS feature, n AS row_count, k AS positives,
       gini, IF(total - below < 1e-6, 0, total - below) AS gain
FROM mix LEFT JOIN children USING (node)
