-- The recipes whose named image has no file.
-- uses: fill_missing, recipes_with_images
SELECT recipe_id, title, image_name FROM fill_missing ANTI JOIN recipes_with_images USING (recipe_id)
