-- Mean loss and accuracy per run, epoch and split.
SELECT run_id, epoch, split, count(*) AS batches, count(*) FILTER (NOT worked) AS failed,
    coalesce(fsum(loss) FILTER (worked), 0) / count(*) AS mean_loss, favg(loss) FILTER (worked) AS mean_ok_loss,
    favg(accuracy) FILTER (worked AND isfinite(accuracy)) AS accuracy
FROM (
    SELECT *, coalesce(isfinite(loss), false) AS worked
    FROM batch_losses
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split, step ORDER BY log_id DESC) = 1
)
GROUP BY ALL
