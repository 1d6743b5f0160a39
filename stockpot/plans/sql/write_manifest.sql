-- The pictured recipes as a CSV manifest gives them back.
-- uses: resolve_image_paths
SELECT recipe_id, nullif(title, '') AS title, nullif(ingredients, '') AS ingredients,
    nullif(instructions, '') AS instructions, nullif(r.image_name, '') AS image_name, image_path
FROM recipes r JOIN resolve_image_paths USING (recipe_id)
WHERE image_path IS NOT NULL
