-- Each text without blank, repeated and generic lines.
-- uses: distinct_generations
WITH kept AS (
    SELECT generation_id, line, min(line_no) AS line_no
    FROM (
        SELECT generation_id, file_name, unnest(string_split(text, E'\n')) AS line,
            generate_subscripts(string_split(text, E'\n'), 1) AS line_no
        FROM distinct_generations
    )
    WHERE regexp_matches(line, '[^\t-\r\x1c-\x20\x85\p{Z}]')
        AND (lower(line) NOT LIKE '%baking sheet%' OR regexp_matches(file_name, 'turkey|pork|shrimp'))
    GROUP BY ALL
)
SELECT generation_id, coalesce(string_agg(line, E'\n' ORDER BY line_no), '') AS text, count(line)::INT AS line_count
FROM distinct_generations g LEFT JOIN kept USING (generation_id)
WHERE g.text IS NOT NULL
GROUP BY generation_id
