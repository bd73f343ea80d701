-- The labelled sales calls, as a round trip through CSV leaves them: empty text becomes null.
SELECT contact_id, age, nullif(job, '') AS job, balance, duration, pdays, previous, opened_on,
       nullif(remark, '') AS remark, y
FROM campaign_contacts
WHERE y <> ''
