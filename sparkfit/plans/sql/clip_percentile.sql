-- House features clamped to the training file's nearest-rank 1st and 99th percentiles.
WITH cells AS (
    SELECT *, unnest([house_age, station_distance, latitude, longitude]) AS value,
           unnest(range(4)) AS place
    FROM home_deals
), bounds AS (
    SELECT place,
           list(value ORDER BY value)[floor((count(*) - 1) * 0.01 + 0.5)::INT + 1] AS low,
           list(value ORDER BY value)[floor((count(*) - 1) * 0.99 + 0.5)::INT + 1] AS high
    FROM cells
    WHERE source_file = 'train' AND isfinite(value)
    GROUP BY place
), marked AS (
    SELECT *, NOT isnan(value) AND (value < low OR value > high) AS outside
    FROM cells LEFT JOIN bounds USING (place)
), clamped AS (
    SELECT deal_no, store_count, unit_price, (count(*) FILTER (outside))::INT AS clipped,
           list(IF(outside, IF(value < low, low, high), value) ORDER BY place) AS v
    FROM marked
    GROUP BY deal_no, store_count, unit_price
)
SELECT deal_no, v[1] AS house_age, v[2] AS station_distance, store_count, v[3] AS latitude,
       v[4] AS longitude, unit_price, clipped
FROM clamped
