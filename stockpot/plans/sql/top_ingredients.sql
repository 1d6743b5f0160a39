-- The 25 commonest items.
-- uses: ingredient_counts
SELECT (row_number() OVER (ORDER BY occurrences DESC, first_recipe_id, first_pos))::INT AS place, item, occurrences
FROM ingredient_counts
QUALIFY place <= 25
