-- Rewards of finished evaluation episodes by learner and learning rate.
WITH rates AS (
    SELECT run_id, coalesce(max(learning_rate), 0.1) AS learning_rate FROM taxi_steps GROUP BY run_id
), episodes AS (
    SELECT episode_id, run_id, learner, sum(reward) AS reward
    FROM (SELECT DISTINCT ON (episode_id, t) * FROM taxi_steps WHERE phase = 'eval')
    GROUP BY ALL
    HAVING bool_or(done OR truncated)
)
SELECT learner, learning_rate, count(DISTINCT run_id) AS runs, count(*) AS episodes,
       sum(reward) AS total_reward, sum(reward) / count(*) AS avg_reward
FROM episodes JOIN rates USING (run_id)
GROUP BY learner, learning_rate
