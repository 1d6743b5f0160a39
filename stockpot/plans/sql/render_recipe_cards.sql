-- The text card of every titled recipe.
-- uses: parse_ingredients, resolve_image_paths
SELECT recipe_id, concat(
    'Recipe: ', title, E'\nIngredients:\n', bullets, E'\nInstructions:\n', instructions,
    E'\n\nMacros: Calories: ', coalesce(trunc(calories)::HUGEINT::VARCHAR, '?'),
    ' kcal, Protein: ', coalesce(trunc(protein)::HUGEINT::VARCHAR, '?'),
    'g, Carbs: ', coalesce(trunc(carbs)::HUGEINT::VARCHAR, '?'),
    'g, Fat: ', coalesce(trunc(fat)::HUGEINT::VARCHAR, '?'),
    E'g\n\nImage: ', coalesce(image_path, 'Not found'), E'\n'
) AS card
FROM recipes
JOIN resolve_image_paths USING (recipe_id)
LEFT JOIN (
    SELECT recipe_id, string_agg('- ' || item || E'\n', '' ORDER BY pos) AS bullets FROM parse_ingredients GROUP BY ALL
) USING (recipe_id)
WHERE title IS NOT NULL
