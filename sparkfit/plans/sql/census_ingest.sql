-- Typed census fields with each line's status.
WITH parts AS (
    SELECT line_id,
           [nullif(nullif(ltrim(part, ' '), ''), '?') FOR part IN string_split(raw_line, ',')] AS f
    FROM census_lines
    WHERE ltrim(raw_line, ' ') <> ''
), marked AS (
    SELECT line_id, f, CASE
        WHEN len(f) <> 15 OR f[15] NOT IN ('<=60K', '>60K') OR list_bool_or(
            [NOT regexp_full_match(f[i], '[0-9]{1,9}') FOR i IN [1, 3, 5, 11, 12, 13]]
        ) THEN 'malformed'
        WHEN list_count(f) < 15 THEN 'incomplete'
        ELSE 'complete' END AS status
    FROM parts
)
SELECT line_id, status, f[1]::INT AS age, f[2] AS workclass, f[3]::INT AS fnlwgt, f[4] AS education,
       f[5]::INT AS education_num, f[6] AS marital_status, f[7] AS occupation, f[8] AS relationship,
       f[9] AS race, f[10] AS sex, f[11]::INT AS capital_gain, f[12]::INT AS capital_loss,
       f[13]::INT AS hours_per_week, f[14] AS native_country, f[15] AS income
FROM (SELECT line_id, status, IF(status = 'malformed', NULL, f) AS f FROM marked)
