-- The first 80% of the recipes for training, and the rest for validation.
SELECT recipe_id, pos, if(pos < total * 4 // 5, 'train', 'val') AS split
FROM (SELECT recipe_id, row_number() OVER (ORDER BY recipe_id) - 1 AS pos, count(*) OVER () AS total FROM recipes)
