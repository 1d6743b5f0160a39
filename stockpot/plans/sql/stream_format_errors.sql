-- Failures and format errors per run and UTC day, once everything has arrived.
-- uses: distinct_generations
SELECT run_id, make_timestamp(epoch_us(created_at))::DATE AS created_day, count(*) AS texts,
    count(*) - count(text) AS failed, count(*) FILTER (g.malformed) AS malformed,
    100 * count(*) FILTER (g.malformed) / count(*) AS error_rate
FROM distinct_generations g
GROUP BY ALL
