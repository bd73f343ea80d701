-- Each feature's best Gini split, found by trying every distinct value.
WITH cells AS (
    SELECT row_id, target, unnest(x) AS value, unnest(range(20)) AS place
    FROM (SELECT row_id, target, [*COLUMNS('feature_')] AS x FROM feature_rows)
), points AS (
    SELECT place, value, count(*) AS size, sum(target) AS ones
    FROM cells
    WHERE isfinite(value) AND target IS NOT NULL
    GROUP BY place, value
), sides AS (
    SELECT place, value, sum(size) OVER through AS nl, sum(ones) OVER through AS kl,
           sum(size) OVER whole AS n, sum(ones) OVER whole AS k
    FROM points
    WINDOW whole AS (PARTITION BY place), through AS (PARTITION BY place ORDER BY value)
), near_best AS (
    SELECT place, value AS threshold, nl::BIGINT AS left_rows,
           2 * (kl * (nl - kl) / nl + (k - kl) * (n - nl - k + kl) / (n - nl)) / n AS loss,
           2 * k * (n - k) / (n * n) - loss AS gain
    FROM sides
    WHERE nl < n
    QUALIFY loss <= min(loss) OVER (PARTITION BY place) + 1e-12 AND gain > 1e-12
), best AS (
    SELECT DISTINCT ON (place) * FROM near_best ORDER BY place, threshold
), sizes AS (
    SELECT place, count(*) FILTER (isfinite(value) AND target IS NOT NULL) AS row_count
    FROM cells
    GROUP BY place
)
SELECT 'feature_' || place AS feature, row_count, threshold, left_rows, loss, gain,
       gain IS NOT NULL AND row_number() OVER (ORDER BY gain DESC NULLS LAST, place) = 1 AS is_best
FROM sizes LEFT JOIN best USING (place)
