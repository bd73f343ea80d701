-- The 16 standardised 7 x 7 patches of every whole image.
SELECT image_id, patch_no::INT AS patch_no, [
    (pixels[(patch_no // 4 * 7 + i // 7) * 28 + patch_no % 4 * 7 + i % 7 + 1]::DOUBLE / 255
        - 0.1307) / 0.3081
    FOR i IN range(49)
] AS patch
FROM (
    SELECT image_id, pixels, unnest(range(16)) AS patch_no
    FROM digit_images
    WHERE len(pixels) = 784 AND list_count(pixels) = 784
)
