-- The size of both halves of the stratified split.
-- uses: validation_quotas
SELECT split, sum(size)::BIGINT AS examples, count(*) AS classes,
    greatest(1, sum(size) // 16)::BIGINT AS steps_per_epoch
FROM (
    SELECT 'val' AS split, val_quota AS size FROM validation_quotas
    UNION ALL SELECT 'train', examples - val_quota FROM validation_quotas
)
WHERE size > 0
GROUP BY split
