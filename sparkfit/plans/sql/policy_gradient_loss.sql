-- Reward and policy-gradient losses of every training episode.
WITH steps AS (
    SELECT DISTINCT episode_id, t, run_id, episode_no, reward, probs[action + 1]::DOUBLE AS chance
    FROM pole_steps
    WHERE phase = 'train'
), returns AS (
    SELECT s.episode_id, s.t, sum(later.reward * 0.95::DOUBLE ^ (later.t - s.t)) AS value
    FROM steps s JOIN steps later ON later.episode_id = s.episode_id AND later.t >= s.t
    GROUP BY s.episode_id, s.t
), advantages AS (
    SELECT episode_id, t,
           coalesce((value - avg(value) OVER episode) / nullif(stddev(value) OVER episode, 0), 0)
               AS advantage
    FROM returns
    WINDOW episode AS (PARTITION BY episode_id)
)
SELECT episode_id, run_id, episode_no, count(*) AS steps, sum(reward) AS total_reward,
       coalesce(sum(-ln(chance) * advantage), 0) AS log_loss,
       coalesce(sum(-chance * advantage), 0) AS chance_loss
FROM steps JOIN advantages USING (episode_id, t)
GROUP BY episode_id, run_id, episode_no
