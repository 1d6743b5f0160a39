-- The three likeliest dishes of every usable photo.
-- uses: photo_classes
SELECT photo_id, place, unit AS label, unit_title AS predicted_title, confidence FROM photo_classes WHERE place <= 3
