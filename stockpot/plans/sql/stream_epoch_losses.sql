-- The loss curves once all logs have arrived.
-- uses: epoch_losses
SELECT run_id, epoch, split, batches, failed, mean_loss FROM epoch_losses
