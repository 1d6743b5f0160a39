-- The runs by their best validation loss, with the quality of their output.
-- uses: epoch_losses, bleu4, pair_with_truth, format_checks
SELECT run_id, row_number() OVER (ORDER BY best_loss, run_id) AS place, best_epoch, best_loss, last_epoch,
    mean_score AS bleu4, error_rate
FROM (
    SELECT run_id, first(epoch ORDER BY mean_loss, epoch) AS best_epoch, min(mean_loss) AS best_loss
    FROM epoch_losses
    WHERE split = 'val'
    GROUP BY ALL
)
JOIN (SELECT run_id, max(epoch) AS last_epoch FROM batch_losses GROUP BY ALL) USING (run_id)
LEFT JOIN (
    SELECT run_id, avg(score) AS mean_score FROM bleu4 JOIN pair_with_truth USING (generation_id) GROUP BY ALL
) USING (run_id)
LEFT JOIN format_checks USING (run_id)
