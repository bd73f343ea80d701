-- The sales calls' numbers with nulls filled by the labelled rows' mean, their mode, or 0.
WITH cells AS (
    SELECT contact_id, y, unnest([age, balance, duration, pdays, old_rating]::DOUBLE[]) AS value,
           unnest(range(5)) AS place
    FROM campaign_contacts
), counts AS (
    SELECT place, value, count(*) AS times
    FROM cells
    WHERE y IS NOT NULL AND value IS NOT NULL
    GROUP BY place, value
), fills AS (
    SELECT place, sum(value * times) / sum(times) AS mean,
           first(value ORDER BY times DESC, value) AS mode
    FROM counts
    GROUP BY place
), filled AS (
    SELECT strategy, contact_id, list(coalesce(value, fill) ORDER BY place) AS v
    FROM (
        SELECT *, unnest(['mean', 'mode', 'constant']) AS strategy, unnest([mean, mode, 0]) AS fill
        FROM cells LEFT JOIN fills USING (place)
    )
    GROUP BY strategy, contact_id
)
SELECT strategy, contact_id, v[1] AS age, v[2] AS balance, v[3] AS duration, v[4] AS pdays,
       v[5] AS old_rating
FROM filled
