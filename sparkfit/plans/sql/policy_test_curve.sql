-- The average reward of the test episodes that follow a training episode.
SELECT run_id, episode_no, count(DISTINCT episode_id) AS episodes,
       sum(reward) / episodes AS avg_reward, avg_reward >= 200 AS goal_met
FROM (SELECT DISTINCT ON (episode_id, t) * FROM pole_steps WHERE phase = 'eval')
GROUP BY run_id, episode_no
