-- Each usable photo in token space, alone and added to the first token.
-- uses: photo_outputs
SELECT photo_id, list(output ORDER BY unit) AS projected, list(output + token[unit + 1] ORDER BY unit) AS fused
FROM (SELECT *, (SELECT weights FROM model_weights WHERE layer = 'first_token') AS token FROM photo_outputs)
WHERE layer = 'projection'
GROUP BY photo_id
