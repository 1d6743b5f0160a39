-- Each generation once, with its lower-case file name and whether it keeps the format.
SELECT DISTINCT *, lower(string_split(image_path, '/')[-1]) AS file_name,
    coalesce(regexp_matches(text, '^[\t-\r\x1c-\x20\x85\p{Z}]*TITLE:'), false) AS titled,
    NOT coalesce(text LIKE '%TITLE:%' AND text LIKE '%INGREDIENTS:%' AND text LIKE '%INSTRUCTIONS:%', false)
        AS malformed
FROM generations
