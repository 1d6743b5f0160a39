-- The validated epochs, and whether each beats all earlier ones.
-- uses: epoch_losses
SELECT e.run_id, e.epoch, e.mean_loss AS val_loss, e.accuracy AS val_accuracy,
    count(*) FILTER (earlier.mean_loss <= e.mean_loss) = 0 AS best_loss,
    e.accuracy IS NOT NULL AND count(*) FILTER (earlier.accuracy >= e.accuracy) = 0 AS best_accuracy
FROM epoch_losses e
LEFT JOIN epoch_losses earlier ON earlier.run_id = e.run_id AND earlier.split = 'val' AND earlier.epoch < e.epoch
WHERE e.split = 'val'
GROUP BY e.run_id, e.epoch, e.mean_loss, e.accuracy
