-- The items of each chosen plan.
-- uses: chosen_plans, parse_ingredients
SELECT request_id, item, attempt, count(DISTINCT slot)::INT AS meals, count(*)::INT AS occurrences
FROM chosen_plans
JOIN (SELECT DISTINCT * FROM plan_drafts) USING (request_id, attempt)
JOIN parse_ingredients USING (recipe_id)
GROUP BY ALL
