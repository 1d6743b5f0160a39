-- Each recipe's distinct items, with their number.
-- uses: parse_ingredients
SELECT recipe_id, item, count(*) OVER (PARTITION BY recipe_id) AS size
FROM (SELECT DISTINCT recipe_id, item FROM parse_ingredients)
