-- Recipes matched to files by a key that ignores spelling.
-- uses: scan_image_catalog
WITH keys AS (
    SELECT name, replace(regexp_replace(regexp_replace(
        lower(regexp_replace(name, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')),
        '\.(jpg|jpeg|png)$', ''), '[^\p{L}\p{N}_\t-\r\x1c-\x20\x85\p{Z}-]', '', 'g'), ' ', '_') AS image_key
    FROM (SELECT image_name AS name FROM recipes UNION SELECT file_name FROM scan_image_catalog)
)
SELECT r.recipe_id, wanted.image_key, max(f.path) AS image_path, count(*) AS candidates
FROM recipes r
JOIN keys wanted ON wanted.name = r.image_name
JOIN keys offered USING (image_key)
JOIN scan_image_catalog f ON f.file_name = offered.name
GROUP BY ALL
