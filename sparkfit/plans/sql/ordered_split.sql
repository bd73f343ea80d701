-- The first 80% of the labelled rows by id, rounded down, train.
SELECT row_id,
       IF(row_number() OVER (ORDER BY row_id) <= count(*) OVER () * 4 // 5, 'train', 'test')
           AS split
FROM feature_rows
WHERE target IS NOT NULL
