-- The standardised pixels of every whole image.
SELECT image_id, [(pixel::DOUBLE / 255 - 0.1307) / 0.3081 FOR pixel IN pixels] AS pixels
FROM digit_images
WHERE len(pixels) = 784 AND list_count(pixels) = 784
