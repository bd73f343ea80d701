"""Deterministic random sampling based on hashes of row keys.

Unlike ``rand``, these expressions do not depend on row order or partitioning, so reruns and task
retries produce the same values. ``stream`` identifies the purpose and seed, such as
``"split:42"``; different streams are independent.
"""

from __future__ import annotations

import hashlib


def stream_seed(stream: str) -> int:
    """Derive a non-negative 63-bit seed from a stream name."""
    return (
        int.from_bytes(hashlib.blake2b(stream.encode(), digest_size=8).digest(), "big")
        >> 1
    )


def random_key(stream: str, *keys: str) -> str:
    """Hash keys to a uniform 64-bit integer, collision-free for a single integer key column."""
    return f"xxhash64({stream_seed(stream)}L, {', '.join(keys)})"


def uniform(stream: str, *keys: str) -> str:
    """Sample a double uniformly from [0, 1)."""
    return f"(shiftrightunsigned({random_key(stream, *keys)}, 11) * {2.0**-53!r}D)"


def normal(stream: str, *keys: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = uniform(f"{stream}:radius", *keys)
    angle = uniform(f"{stream}:angle", *keys)
    return f"(sqrt(-2 * ln(1 - {radius})) * cos(2 * pi() * {angle}))"


def categorical(probs: str, num_classes: int, stream: str, *keys: str) -> str:
    """Sample a 0-based index from an array of ``num_classes`` probabilities that sum to 1."""
    sample = uniform(stream, *keys)
    cumulative_probs = (
        " + ".join(f"{probs}[{i}]" for i in range(end)) for end in range(1, num_classes)
    )
    return (
        "("
        + " + ".join(
            ["0", *(f"int({sample} >= {bound})" for bound in cumulative_probs)]
        )
        + ")"
    )
