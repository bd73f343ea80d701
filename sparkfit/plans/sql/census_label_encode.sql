-- Each field's rank among its distinct values in the complete lines; numeric ranks scaled to 1.
WITH parts AS (
    SELECT line_id, [ltrim(part, ' ') FOR part IN string_split(raw_line, ',')] AS f
    FROM census_lines
), cells AS (
    SELECT line_id, unnest(f) AS value, unnest(range(1, 16)) AS field
    FROM parts
    WHERE len(f) = 15 AND NOT list_has_any(f, ['', '?']) AND f[15] IN ('<=60K', '>60K')
      AND list_bool_and([regexp_full_match(f[i], '[0-9]{1,9}') FOR i IN [1, 3, 5, 11, 12, 13]])
), codes AS (
    SELECT line_id, field, dense_rank() OVER (
        PARTITION BY field ORDER BY IF(field IN (1, 3, 5, 11, 12, 13), lpad(value, 9, '0'), value)
    ) - 1 AS code
    FROM cells
), shares AS (
    SELECT *, code / greatest(max(code) OVER (PARTITION BY field), 1) AS share FROM codes
), lines AS (
    SELECT line_id, list(code::INT ORDER BY field) AS c, list(share ORDER BY field) AS s
    FROM shares
    GROUP BY line_id
)
SELECT line_id, s[1] AS age, c[2] AS workclass, s[3] AS fnlwgt, c[4] AS education,
       s[5] AS education_num, c[6] AS marital_status, c[7] AS occupation, c[8] AS relationship,
       c[9] AS race, c[10] AS sex, s[11] AS capital_gain, s[12] AS capital_loss,
       s[13] AS hours_per_week, c[14] AS native_country, c[15] AS income
FROM lines
