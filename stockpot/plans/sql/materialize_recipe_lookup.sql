-- The pictured recipes with their labels.
-- uses: fill_missing, recipes_with_images, encode_labels
SELECT r.*, image_path, label
FROM fill_missing r JOIN encode_labels USING (title) JOIN recipes_with_images USING (recipe_id)
