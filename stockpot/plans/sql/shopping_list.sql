-- Each item of every suggested recipe, and whether the pantry holds it.
-- uses: suggest_pantry_recipes, parse_ingredients
SELECT request_id, pos, recipe_id, item, list_contains(pantry, item) AS held
FROM suggest_pantry_recipes JOIN parse_ingredients USING (recipe_id)
