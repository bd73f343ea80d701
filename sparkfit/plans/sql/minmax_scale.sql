-- House measures scaled by the training file's finite range.
WITH cells AS (
    SELECT deal_no, source_file, unnest(range(7)) AS place, unnest([
        transaction_date, house_age, station_distance, store_count, latitude, longitude, unit_price
    ]) AS value
    FROM home_deals
), ranges AS (
    SELECT place, min(value) AS low, max(value) AS high
    FROM cells
    WHERE source_file = 'train' AND isfinite(value)
    GROUP BY place
), scaled AS (
    SELECT deal_no, source_file, list(
        IF(isfinite(value), IF(low = high, 0, (value - low) / (high - low)), value) ORDER BY place
    ) AS v
    FROM cells LEFT JOIN ranges USING (place)
    GROUP BY deal_no, source_file
)
SELECT deal_no, source_file, v[1] AS transaction_date, v[2] AS house_age, v[3] AS station_distance,
       v[4] AS store_count, v[5] AS latitude, v[6] AS longitude, v[7] AS unit_price
FROM scaled
