-- Settings ranked by the average of their runs' best validation loss.
WITH records AS (
    SELECT * FROM training_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch, phase, batch_no ORDER BY logged_at DESC, log_id DESC
    ) = 1
), epochs AS (
    SELECT run_id, epoch, sum(loss * batch_rows) / sum(batch_rows) FILTER (loss IS NOT NULL) AS loss
    FROM records
    WHERE phase = 'val'
    GROUP BY run_id, epoch
), best AS (
    SELECT run_id, min(loss) AS loss FROM epochs WHERE isfinite(loss) GROUP BY run_id
), settings AS (
    SELECT run_id, coalesce(max(hidden_dim), 512) AS hidden_dim,
           coalesce(max(learning_rate), 3e-4) AS learning_rate
    FROM training_log
    GROUP BY run_id
)
SELECT hidden_dim, learning_rate, count(*) AS runs, count(loss) AS scored_runs,
       avg(loss) AS mean_best_loss, min(loss) AS best_loss,
       first(run_id ORDER BY loss, run_id) FILTER (loss IS NOT NULL) AS best_run_id,
       (row_number() OVER (ORDER BY avg(loss) NULLS LAST, hidden_dim, learning_rate))::INT AS rank
FROM settings LEFT JOIN best USING (run_id)
GROUP BY hidden_dim, learning_rate
