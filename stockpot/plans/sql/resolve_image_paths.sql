-- Each recipe's picture file, by extension priority.
SELECT r.recipe_id, r.image_name, coalesce(jpg.path, jpeg.path, png.path) AS image_path
FROM recipes r
LEFT JOIN image_files jpg ON jpg.path = r.image_name || '.jpg'
LEFT JOIN image_files jpeg ON jpeg.path = r.image_name || '.jpeg'
LEFT JOIN image_files png ON png.path = r.image_name || '.png'
