-- The minutes of the first recipe that matches each time request.
-- uses: match_first_title, estimate_times, resolve_image_paths
SELECT request_id, recipe_id, title, prep_minutes, cook_minutes, total_minutes, image_path
FROM match_first_title
LEFT JOIN recipes USING (recipe_id)
LEFT JOIN estimate_times USING (recipe_id)
LEFT JOIN resolve_image_paths USING (recipe_id)
WHERE kind = 'time'
