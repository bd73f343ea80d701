-- Whole images that occur in both files.
SELECT min(image_id) FILTER (source_file = 'train') AS first_train_id,
       min(image_id) FILTER (source_file = 'test') AS first_test_id,
       count(*) FILTER (source_file = 'train') AS train_rows,
       count(*) FILTER (source_file = 'test') AS test_rows,
       count(DISTINCT label) > 1 AS labels_differ
FROM digit_images
WHERE len(pixels) = 784 AND list_count(pixels) = 784
GROUP BY pixels
HAVING train_rows > 0 AND test_rows > 0
