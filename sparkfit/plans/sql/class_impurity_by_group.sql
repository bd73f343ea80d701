-- Entropy, Gini impurity and majority answer at each branch.
WITH classes AS (
    SELECT branch, y, count(*) AS size, size / sum(size) OVER (PARTITION BY branch) AS share
    FROM campaign_contacts
    WHERE y IS NOT NULL
    GROUP BY branch, y
)
SELECT branch, sum(size)::BIGINT AS row_count, sum(-share * log2(share)) AS entropy,
       1 - sum(share * share) AS gini, first(y ORDER BY size DESC, y) AS majority
FROM classes
GROUP BY branch
