-- How many house sales break each rule.
WITH outcomes AS (
    SELECT deal_no,
           isfinite(unit_price) AND unit_price > 0 AS price_positive,
           isfinite(house_age) AND house_age >= 0 AS age_not_negative,
           isfinite(station_distance) AND station_distance >= 0 AS distance_not_negative,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AS position_on_earth,
           source_file IN ('train', 'test') AS known_file
    FROM home_deals
), tallies AS (
    SELECT rule, count(*) AS checked, count(*) FILTER (holds IS NOT TRUE) AS failed,
           min(deal_no) FILTER (holds IS NOT TRUE) AS first_failed
    FROM outcomes UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE deal_no)))
    GROUP BY rule
)
SELECT *, failed = 0 AS ok,
       IF(failed = 0, NULL, format('{} fails for {} of {} rows', rule, failed, checked)) AS message
FROM tallies
