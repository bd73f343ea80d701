-- All monomials of the flower measures up to degree 5, by degree and then by spelling.
WITH RECURSIVE monomials AS (
    SELECT sample_id, [sepal_length, sepal_width, petal_length, petal_width] AS x,
           []::BIGINT[] AS factors, 1::DOUBLE AS value
    FROM flower_samples
    WHERE isfinite(COLUMNS('length|width'))
    UNION ALL
    SELECT sample_id, x, list_append(factors, factor), value * x[factor]
    FROM (SELECT *, unnest(range(coalesce(factors[-1], 1), 5)) AS factor FROM monomials)
    WHERE len(factors) < 5
)
SELECT sample_id, list(value ORDER BY len(factors), factors) AS terms
FROM monomials
GROUP BY sample_id
