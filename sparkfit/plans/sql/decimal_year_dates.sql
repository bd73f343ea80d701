-- Calendar dates from decimal years with up to three decimals, in whole thousandths.
WITH parts AS (
    SELECT deal_no, TRY_CAST(round(transaction_date * 1000) AS INT) AS thousandths,
           make_date(thousandths // 1000, 1, 1) AS new_year,
           make_date(thousandths // 1000 + 1, 1, 1) - new_year AS days
    FROM home_deals
)
SELECT deal_no, new_year + (thousandths % 1000 * days // 1000)::INT AS deal_date,
       year(deal_date)::INT AS deal_year, month(deal_date)::INT AS deal_month,
       day(deal_date)::INT AS deal_day
FROM parts
