-- The totals and score of every drafted plan.
SELECT p.*,
    3 * (abs(p.calories - t.calories) / greatest(1, t.calories) * 100)
    + 2 * (abs(p.protein - t.protein) / greatest(1, t.protein) * 100)
    + 1 * (abs(p.carbs - t.carbs) / greatest(1, t.carbs) * 100)
    + 1 * (abs(p.fat - t.fat) / greatest(1, t.fat) * 100) AS score
FROM (
    SELECT request_id, attempt, count(*)::INT AS meals,
        sum(coalesce(calories, 0) ORDER BY slot) AS calories,
        sum(coalesce(protein, 0) ORDER BY slot) AS protein,
        sum(coalesce(carbs, 0) ORDER BY slot) AS carbs,
        sum(coalesce(fat, 0) ORDER BY slot) AS fat
    FROM (SELECT DISTINCT * FROM plan_drafts) LEFT JOIN recipes USING (recipe_id)
    GROUP BY ALL
) p
JOIN (SELECT DISTINCT * FROM cook_requests WHERE kind = 'meal') t USING (request_id)
WHERE score IS NOT NULL
