-- Each chosen plan's totals against its targets.
-- uses: chosen_plans
WITH compared AS (
    SELECT request_id, attempt, unnest(['calories', 'protein', 'carbs', 'fat']) AS macro,
        unnest([p.calories, p.protein, p.carbs, p.fat]) AS amount,
        unnest([t.calories, t.protein, t.carbs, t.fat]) AS target
    FROM chosen_plans p JOIN (SELECT DISTINCT * FROM cook_requests) t USING (request_id)
)
SELECT request_id, macro, attempt, recipe_ids, trunc(amount)::BIGINT AS total, target,
    trunc(amount - target)::BIGINT AS difference,
    trunc(abs((amount - target) / greatest(1, target) * 100))::BIGINT AS percent_off,
    if(amount > target, 'over', 'under') AS direction
FROM compared
JOIN (
    SELECT request_id, attempt, list(recipe_id ORDER BY slot) AS recipe_ids
    FROM (SELECT DISTINCT * FROM plan_drafts)
    GROUP BY ALL
) USING (request_id, attempt)
