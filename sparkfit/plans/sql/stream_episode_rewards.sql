-- Every episode's totals, once all steps have arrived.
SELECT episode_id, run_id, count(*) AS steps, sum(reward) AS total_reward,
       min(logged_at) AS started_at, max(logged_at) AS last_step_at,
       bool_or(done OR truncated) AS finished
FROM (SELECT DISTINCT ON (episode_id, t) * FROM taxi_steps)
GROUP BY episode_id, run_id
