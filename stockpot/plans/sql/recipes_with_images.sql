-- The recipes whose image exists under its bare name or with an extension.
-- uses: fill_missing, resolve_image_paths
SELECT r.recipe_id, r.title, r.image_name, coalesce(bare.path, extended.image_path) AS image_path
FROM fill_missing r
JOIN resolve_image_paths extended USING (recipe_id)
LEFT JOIN image_files bare ON bare.path = r.image_name
WHERE coalesce(bare.path, extended.image_path) IS NOT NULL
