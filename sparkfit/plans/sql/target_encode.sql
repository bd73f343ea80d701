-- The smoothed share of yes among the answered calls with the same job, and the same branch.
WITH calls AS (
    SELECT *, CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS yes FROM campaign_contacts
)
SELECT contact_id,
       (coalesce(sum(yes) OVER jobs, 0) + avg(yes) OVER ()) / (count(yes) OVER jobs + 1)
           AS job_encoded,
       (coalesce(sum(yes) OVER branches, 0) + avg(yes) OVER ()) / (count(yes) OVER branches + 1)
           AS branch_encoded
FROM calls
WINDOW jobs AS (PARTITION BY job), branches AS (PARTITION BY branch)
