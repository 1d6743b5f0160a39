-- How often each run keeps the recipe format.
-- uses: distinct_generations
SELECT run_id, n AS texts, k AS titled, 2 * k / (n + k) AS title_f1, bad AS malformed, 100 * bad / n AS error_rate
FROM (
    SELECT run_id, count(*) AS n, count(*) FILTER (titled) AS k, count(*) FILTER (malformed) AS bad
    FROM distinct_generations
    GROUP BY ALL
)
