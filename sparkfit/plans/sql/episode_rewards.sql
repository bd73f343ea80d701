-- Every episode's reward and outcome, numbered within its run and phase.
SELECT episode_id, run_id, phase,
       row_number() OVER (PARTITION BY run_id, phase ORDER BY min(logged_at), episode_id) - 1
           AS episode_no,
       count(*) AS steps, max(t) + 1 - count(*) AS lost_steps, sum(reward) AS total_reward,
       CASE WHEN bool_or(done) THEN 'done' WHEN bool_or(truncated) THEN 'truncated' ELSE 'open' END
           AS outcome
FROM (SELECT DISTINCT ON (episode_id, t) * FROM taxi_steps)
GROUP BY episode_id, run_id, phase
