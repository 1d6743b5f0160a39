-- Each example's sparse indicator vector.
-- uses: recipes_with_images, encode_labels
SELECT recipe_id, (SELECT count(*) FROM encode_labels) AS width, [label] AS hot_indices, [1::DOUBLE] AS hot_values
FROM recipes_with_images JOIN encode_labels USING (title)
