-- Smoothed sentence BLEU-4, from one row per n-gram.
-- uses: pair_with_truth
WITH tokens AS (
    SELECT generation_id,
        regexp_extract_all(lower(generated_text), '[\p{L}\p{N}_]+|[^\t-\r\x1c-\x20\x85\p{Z}]') AS written,
        regexp_extract_all(lower(true_text), '[\p{L}\p{N}_]+|[^\t-\r\x1c-\x20\x85\p{Z}]') AS truth
    FROM pair_with_truth
), orders AS (
    SELECT *, unnest([1, 2, 3, 4]) AS n FROM tokens
), grams AS (
    SELECT generation_id, n, is_true,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM (SELECT generation_id, n, unnest([false, true]) AS is_true, unnest([written, truth]) AS words FROM orders)
), matched AS (
    SELECT generation_id, n, sum(clipped) AS matches
    FROM (
        SELECT generation_id, n, least(count(*) FILTER (is_true), count(*) FILTER (NOT is_true)) AS clipped
        FROM grams
        GROUP BY generation_id, n, gram
    )
    GROUP BY ALL
)
SELECT generation_id, c AS generated_tokens, r AS true_tokens, if(
    max(matches) = 0,
    0,
    exp(avg(ln(if(matches = 0, 0.1, matches::DOUBLE) / greatest(1, c - n + 1)))) * if(c > r, 1, exp(1 - r / c))
) AS score
FROM (SELECT generation_id, len(written)::INT AS c, len(truth)::INT AS r FROM tokens) JOIN matched USING (generation_id)
GROUP BY generation_id, c, r
