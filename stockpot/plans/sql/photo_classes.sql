-- Every class of every usable photo, with its place and probability.
-- uses: photo_outputs
SELECT *, (row_number() OVER (PARTITION BY photo_id ORDER BY output DESC, unit))::INT AS place,
    odds / sum(odds) OVER (PARTITION BY photo_id) AS confidence
FROM (
    SELECT *, exp(output - max(output) OVER (PARTITION BY photo_id)) AS odds
    FROM photo_outputs
    WHERE layer = 'feature_head'
)
