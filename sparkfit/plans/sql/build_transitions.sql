-- Distinct steps in playing order, with the next action and the count of finished episodes.
WITH steps AS (
    SELECT DISTINCT * EXCLUDE received_at, done OR truncated AS ends_episode FROM taxi_steps
)
SELECT episode_id, t, run_id, count(*) OVER earlier AS step_no,
       count(*) FILTER (ends_episode) OVER earlier AS episodes_finished,
       state, action, reward, next_state,
       IF(NOT ends_episode AND lead(t) OVER episode = t + 1, lead(action) OVER episode, NULL)
           AS next_action,
       ends_episode
FROM steps
WINDOW episode AS (PARTITION BY episode_id ORDER BY t),
       earlier AS (
           PARTITION BY run_id ORDER BY logged_at, episode_id, t
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
