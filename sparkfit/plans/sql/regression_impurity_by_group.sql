-- Mean and median price, and the spread around each, by number of stores.
SELECT store_count, count(*) AS row_count, avg(unit_price) AS mean_price,
       min(middle) AS median_price, var_pop(unit_price) AS variance,
       avg(abs(unit_price - middle)) AS median_deviation
FROM (
    SELECT *, median(unit_price) OVER (PARTITION BY store_count) AS middle
    FROM home_deals
    WHERE isfinite(unit_price)
)
GROUP BY store_count
