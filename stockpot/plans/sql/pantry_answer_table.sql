-- The best recipe for every possible pantry, found by trying all of them.
-- uses: top_ingredients, recipe_items
WITH pantries AS (
    SELECT a.item AS item_1, b.item AS item_2, c.item AS item_3, d.item AS item_4,
        (1 << a.place) + (1 << b.place) + (1 << c.place) + (1 << d.place) AS held
    FROM top_ingredients a
    JOIN top_ingredients b ON a.place < b.place
    JOIN top_ingredients c ON b.place < c.place
    JOIN top_ingredients d ON c.place < d.place
), listed AS (
    SELECT recipe_id, size, bit_or(1 << place) AS used FROM recipe_items JOIN top_ingredients USING (item) GROUP BY ALL
), most AS (
    SELECT held, max(bit_count(held & used))::INT AS matches FROM pantries JOIN listed ON held & used > 0 GROUP BY ALL
)
SELECT item_1, item_2, item_3, item_4, first(recipe_id ORDER BY size, recipe_id) AS recipe_id, matches,
    min(size - matches)::INT AS missing
FROM pantries JOIN most USING (held) JOIN listed ON bit_count(held & used) = matches
GROUP BY ALL
