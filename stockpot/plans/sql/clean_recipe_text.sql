-- The complete recipes that are long enough once cleaned, as training text.
SELECT recipe_id, ingredients, instructions,
    'TITLE: ' || title || ' INGREDIENTS: ' || ingredients || ' INSTRUCTIONS: ' || instructions AS text
FROM (
    SELECT recipe_id, title,
        regexp_replace(ingredients, '[^\p{L}\p{N}_\t-\r\x1c-\x20\x85\p{Z},.-]', '', 'g') AS ingredients,
        regexp_replace(instructions, '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g') AS instructions
    FROM recipes
    WHERE title IS NOT NULL AND image_name IS NOT NULL
)
WHERE length(ingredients) > 10 AND length(instructions) > 20
