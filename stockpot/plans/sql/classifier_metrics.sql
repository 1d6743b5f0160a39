-- Accuracy and cross-entropy per split.
-- uses: photo_classes
SELECT split, count(*) AS examples, avg(hits) AS accuracy, avg(-ln(least(greatest(chance, 1e-7), 1 - 1e-7))) AS loss
FROM (
    SELECT split, count(*) FILTER (place = 1 AND unit_title = title) AS hits,
        coalesce(sum(confidence) FILTER (unit_title = title), 0) AS chance
    FROM photo_classes
    WHERE split IS NOT NULL AND title IS NOT NULL
    GROUP BY photo_id, split
)
GROUP BY split
