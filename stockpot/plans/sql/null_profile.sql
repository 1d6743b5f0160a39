-- The nulls in each required column.
SELECT unnest(['title', 'ingredients', 'instructions', 'image_name']) AS column_name,
    total_rows - unnest(filled) AS null_rows, total_rows
FROM (
    SELECT count(*) AS total_rows, [count(title), count(ingredients), count(instructions), count(image_name)] AS filled
    FROM recipes
)
