-- The files that have a picture extension.
SELECT path, string_split(path, '/')[-1] AS file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem,
    lower(string_split(path, '.')[-1]) AS ext, octet_length(content) AS size_bytes, path NOT LIKE '%/%' AS top_level
FROM image_files
WHERE regexp_matches(lower(path), '\.(jpg|jpeg|png)$')
