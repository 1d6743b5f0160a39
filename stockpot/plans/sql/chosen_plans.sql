-- Each request's first good draft, or else its earliest best.
-- uses: score_meal_plans
SELECT * FROM score_meal_plans
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY greatest(score, 10), score >= 10, attempt) = 1
