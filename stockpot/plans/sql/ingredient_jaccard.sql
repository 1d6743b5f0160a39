-- All pairs with a similarity of at least 3/5, found by counting every overlap.
-- uses: recipe_items
SELECT a.recipe_id AS left_id, b.recipe_id AS right_id, count(*)::INT AS shared,
    (a.size + b.size - count(*))::INT AS combined, shared / combined AS similarity
FROM recipe_items a JOIN recipe_items b ON a.item = b.item AND a.recipe_id < b.recipe_id
WHERE a.size >= 3 AND b.size >= 3
GROUP BY a.recipe_id, b.recipe_id, a.size, b.size
HAVING 5 * shared >= 3 * combined
