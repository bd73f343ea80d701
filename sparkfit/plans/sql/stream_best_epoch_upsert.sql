-- Every run's best validation epoch, once the whole log has arrived.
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
)
SELECT run_id, count(*) AS epochs,
       min(epoch) FILTER (isfinite(loss) AND loss <= best + 1e-12) AS best_epoch,
       min(best) AS best_val_loss
FROM (SELECT *, min(loss) FILTER (isfinite(loss)) OVER (PARTITION BY run_id) AS best FROM epochs)
GROUP BY run_id
