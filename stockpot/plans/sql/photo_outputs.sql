-- The output of every unit of the layers that take photo vectors, for every usable photo.
WITH usable AS MATERIALIZED (
    SELECT * FROM photo_features WHERE len(features) = 128 AND len([x FOR x IN features IF isfinite(x)]) = 128
)
SELECT photo_id, split, p.title, layer, unit, w.title AS unit_title,
    bias + list_sum([pair[1] * pair[2]::DOUBLE FOR pair IN list_zip(weights, features)]) AS output
FROM usable p JOIN model_weights w ON len(weights) = len(features)
