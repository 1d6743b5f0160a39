-- How often each item occurs, and where first.
-- uses: parse_ingredients
SELECT item, count(*) AS occurrences, count(DISTINCT recipe_id) AS recipe_count, min(recipe_id) AS first_recipe_id,
    first(pos ORDER BY recipe_id, pos) AS first_pos
FROM parse_ingredients
GROUP BY item
