-- Features, target and label of every numeric text line that has tokens.
WITH tokenised AS (
    SELECT line_id, source_file, source_file IN ('cls_train', 'cls_test') AS has_class,
           regexp_extract_all(split_part(raw_line, '#', 1), '[^ \t\r]+') AS tokens
    FROM point_lines
), marked AS (
    SELECT *, [TRY_CAST(token AS DOUBLE) FOR token IN tokens] AS numbers,
           len(tokens) = IF(has_class, 3, 2) AND list_bool_and([
               regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND coalesce(isfinite(TRY_CAST(token AS DOUBLE)), FALSE)
               FOR token IN tokens
           ]) AS well_formed
    FROM tokenised
    WHERE len(tokens) > 0
)
SELECT line_id, source_file, well_formed,
       IF(well_formed, numbers[:-2], NULL) AS features,
       IF(well_formed, numbers[-1], NULL) AS y,
       IF(well_formed AND has_class, (numbers[-1] > 0)::INT, NULL) AS label
FROM marked
