"""SQL expressions for square grayscale images stored as row-major arrays."""

from __future__ import annotations

from sparkfit.functions.expressions import constant

# Digit images: side length, maximum pixel value, and mean and std of pixels scaled to [0, 1].
DIGIT_IMAGE_SIZE = 28
PIXEL_MAX = 255
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081


def is_complete_image(pixels: str, side: int = DIGIT_IMAGE_SIZE) -> str:
    """Check that an image has the expected size and no null pixels. The result is never null."""
    # Searching for an impossible value returns null exactly when an element is null. Unlike a
    # lambda, it compiles to a plain loop.
    return f"((size({pixels}) = {side * side} AND NOT array_contains({pixels}, -32768S)) <=> TRUE)"


def normalize_pixel(pixel: str) -> str:
    """Normalize a grayscale value to the scale the digit models expect."""
    return f"(({pixel} / {PIXEL_MAX}D - {PIXEL_MEAN}D) / {PIXEL_STD}D)"


def patch_layout(side: int, patch_size: int) -> list[list[int]]:
    """Return the flat pixel indices of each square patch, in row-major order."""
    if patch_size < 1 or side % patch_size:
        raise ValueError(
            f"a patch size of {patch_size} does not divide the image side {side}"
        )
    offsets = range(0, side, patch_size)
    return [
        [
            (top + row) * side + left + column
            for row in range(patch_size)
            for column in range(patch_size)
        ]
        for top in offsets
        for left in offsets
    ]


def normalized_patches(pixels: str, side: int, patch_size: int) -> str:
    """Split an image into an array of non-overlapping patches of normalized pixels."""
    indices = constant(patch_layout(side, patch_size), "array<array<int>>")
    pixel = normalize_pixel(f"{pixels}[_place]")
    return f"transform({indices}, _places -> transform(_places, _place -> {pixel}))"
