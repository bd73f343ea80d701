-- Nulls of every sales-call column, and the extremes and narrowest type of the integer ones.
WITH counts AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM campaign_contacts)
    UNPIVOT (present FOR column_name IN (COLUMNS(*)))
), extremes AS (
    SELECT column_name, min(value) AS min_value, max(value) AS max_value, CASE
        WHEN min(value) >= -128 AND max(value) <= 127 THEN 'tinyint'
        WHEN min(value) >= -32768 AND max(value) <= 32767 THEN 'smallint'
        ELSE 'bigint' END AS narrow_type
    FROM campaign_contacts UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        contact_id, age, balance, call_day, duration, campaign, pdays, previous, old_rating
    ))
    GROUP BY column_name
), size AS (
    SELECT count(*) AS row_count FROM campaign_contacts
)
SELECT column_name, (FROM size) AS row_count, (FROM size) - present AS null_count,
       min_value, max_value, narrow_type
FROM counts LEFT JOIN extremes USING (column_name)
