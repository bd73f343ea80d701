-- Ten contiguous folds of the training sales, the first ones a row larger.
SELECT deal_no, (ntile(10) OVER (ORDER BY deal_no) - 1)::INT AS fold
FROM home_deals
WHERE source_file = 'train'
