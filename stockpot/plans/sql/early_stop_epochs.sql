-- Where each run has first gone five validated epochs without improving.
-- uses: best_epochs
WITH stops AS (
    SELECT run_id, min(epoch) FILTER (NOT improved_lately) AS stop_epoch
    FROM (
        SELECT *, bool_or(best_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS 4 PRECEDING) AS improved_lately
        FROM best_epochs
    )
    GROUP BY ALL
)
SELECT run_id, stop_epoch, first(epoch ORDER BY val_loss, epoch) AS best_epoch, min(val_loss) AS best_loss
FROM stops JOIN best_epochs USING (run_id)
WHERE stop_epoch IS NULL OR epoch < stop_epoch
GROUP BY ALL
