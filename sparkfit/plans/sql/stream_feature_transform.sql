-- Every call's filled balance and encoded branch, both fitted on the answered calls.
WITH calls AS (
    SELECT *, CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS yes FROM campaign_contacts
)
SELECT contact_id,
       coalesce(balance, (SELECT median(balance::DOUBLE) FROM calls WHERE yes IS NOT NULL))
           AS balance,
       calls.balance IS NULL AS balance_was_missing,
       (coalesce(sum(yes) OVER branches, 0) + avg(yes) OVER ()) / (count(yes) OVER branches + 1)
           AS branch_encoded
FROM calls
WINDOW branches AS (PARTITION BY branch)
