-- The recipes that name an image, with placeholders for missing texts.
SELECT recipe_id, coalesce(title, 'No title available') AS title,
    coalesce(ingredients, 'No ingredients available') AS ingredients,
    coalesce(instructions, 'No instructions available') AS instructions, image_name
FROM recipes
WHERE image_name IS NOT NULL
