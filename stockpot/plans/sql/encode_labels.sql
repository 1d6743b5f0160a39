-- The titles of pictured recipes, numbered.
-- uses: recipes_with_images
SELECT row_number() OVER (ORDER BY title) - 1 AS label, title, count(*) AS examples, min(recipe_id) AS first_recipe_id
FROM recipes_with_images
GROUP BY title
