-- What becomes of each pantry entry.
-- uses: typed_entries, top_ingredients
WITH marked AS (
    SELECT request_id, pos, item, place IS NOT NULL AS listed,
        row_number() OVER (PARTITION BY request_id, item ORDER BY pos) = 1 AS is_new
    FROM typed_entries LEFT JOIN top_ingredients USING (item)
    WHERE kind = 'pantry'
)
SELECT request_id, pos, item, CASE
    WHEN sum((listed AND is_new)::INT) OVER earlier >= 4 THEN 'unused'
    WHEN NOT listed THEN 'not_listed'
    WHEN NOT is_new THEN 'repeat'
    ELSE 'accepted' END AS status
FROM marked
WINDOW earlier AS (PARTITION BY request_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
