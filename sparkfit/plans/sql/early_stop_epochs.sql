-- Early stopping with a patience of 10, walked epoch by epoch.
WITH RECURSIVE records AS (
    SELECT * FROM training_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch, phase, batch_no ORDER BY logged_at DESC, log_id DESC
    ) = 1
), curves AS (
    SELECT run_id, epoch, sum(correct) / sum(batch_rows) AS accuracy,
           sum(loss * batch_rows) / sum(batch_rows) FILTER (loss IS NOT NULL) AS loss
    FROM records
    WHERE phase = 'val'
    GROUP BY run_id, epoch
), scores AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY epoch) AS place
    FROM curves UNPIVOT (score FOR metric IN (loss, accuracy))
), walk AS (
    SELECT run_id, metric, unnest([0, 0.01]::DOUBLE[]) AS min_delta, place, epoch,
           epoch AS best_epoch, score AS best_score, 0 AS stale
    FROM scores
    WHERE place = 1
    UNION ALL
    SELECT run_id, metric, min_delta, place, epoch, IF(beats, epoch, best_epoch),
           IF(beats, score, best_score), IF(beats, 0, stale + 1)
    FROM (
        SELECT s.*, min_delta, best_epoch, best_score, stale,
               IF(s.metric = 'loss', best_score - score, score - best_score) AS margin,
               NOT isnan(margin) AND margin > min_delta + 1e-12 AS beats
        FROM walk w
        JOIN scores s ON s.run_id = w.run_id AND s.metric = w.metric AND s.place = w.place + 1
        WHERE stale < 10
    )
)
SELECT run_id, metric, min_delta, best_epoch, best_score, IF(stale = 10, epoch, NULL) AS stop_epoch
FROM walk
QUALIFY place = max(place) OVER (PARTITION BY run_id, metric, min_delta)
