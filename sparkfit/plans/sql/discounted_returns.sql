-- Each step's discounted return, summed directly over the later steps of its episode.
WITH steps AS (
    SELECT DISTINCT episode_id, t, reward FROM pole_steps
), returns AS (
    SELECT s.episode_id, s.t, sum(later.reward * 0.95::DOUBLE ^ (later.t - s.t)) AS value
    FROM steps s JOIN steps later ON later.episode_id = s.episode_id AND later.t >= s.t
    GROUP BY s.episode_id, s.t
)
SELECT episode_id, t, value AS discounted_return,
       coalesce((value - avg(value) OVER episode) / nullif(stddev(value) OVER episode, 0), 0)
           AS standardized_return
FROM returns
WINDOW episode AS (PARTITION BY episode_id)
