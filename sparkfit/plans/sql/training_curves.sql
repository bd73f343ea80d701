-- Row-weighted loss and accuracy of every run and epoch, from each batch's latest record.
WITH records AS (
    SELECT * FROM training_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch, phase, batch_no ORDER BY logged_at DESC, log_id DESC
    ) = 1
), phases AS (
    SELECT run_id, epoch, phase, sum(batch_rows)::BIGINT AS size,
           sum(loss * batch_rows) / sum(batch_rows) FILTER (loss IS NOT NULL) AS loss,
           sum(correct) / sum(batch_rows) AS accuracy
    FROM records
    GROUP BY run_id, epoch, phase
)
SELECT run_id, epoch,
       coalesce(t.size, 0) AS train_rows, t.loss AS train_loss, t.accuracy AS train_accuracy,
       coalesce(v.size, 0) AS val_rows, v.loss AS val_loss, v.accuracy AS val_accuracy
FROM (FROM phases WHERE phase = 'train') t
FULL JOIN (FROM phases WHERE phase = 'val') v USING (run_id, epoch)
