-- How many examples of each title are held out, by the largest-remainder method.
-- uses: encode_labels
WITH shares AS (
    SELECT title, examples, sum(examples) OVER () AS n, (n + 4) // 5 AS v, v * examples // n AS base
    FROM encode_labels
    WHERE examples > 1
)
SELECT title, examples,
    (base + (row_number() OVER (ORDER BY v * examples % n DESC, title) <= v - sum(base) OVER ())::INT)::BIGINT
        AS val_quota
FROM shares
UNION ALL SELECT title, examples, 0 FROM encode_labels WHERE examples = 1
