-- The mean loss of each rated text, and the perplexity of its first 400 positions.
WITH texts AS (
    SELECT DISTINCT * FROM token_scores
), rated AS (
    SELECT *, coalesce(isfinite(log_prob), false) AS usable
    FROM (
        SELECT generation_id, unnest(label_ids) AS label, unnest(log_probs)::DOUBLE AS log_prob,
            generate_subscripts(label_ids, 1) AS place
        FROM texts
        WHERE len(label_ids) = len(log_probs)
    )
    WHERE label != -100
)
SELECT generation_id, if(any_value(len(label_ids) = len(log_probs)), count(label), NULL)::INT AS token_count,
    if(bool_and(usable), avg(-log_prob) FILTER (usable), NULL) AS loss,
    if(bool_and(usable) FILTER (place <= 400), exp(avg(-log_prob) FILTER (usable AND place <= 400)), NULL) AS perplexity
FROM texts LEFT JOIN rated USING (generation_id)
GROUP BY generation_id
