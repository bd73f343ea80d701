"""Unbatched reference forward passes for the stored neural networks."""

import math

import numpy as np

erf = np.vectorize(math.erf)


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def gelu(x):
    return x * (1 + erf(x / math.sqrt(2))) / 2


def linear(w, name, x):
    return x @ w[f"{name}.weight"].T + w.get(f"{name}.bias", 0)


def norm(w, name, x):
    normalised = (x - x.mean(-1, keepdims=True)) / np.sqrt(
        x.var(-1, keepdims=True) + 0.00001
    )
    return normalised * w[f"{name}.weight"] + w[f"{name}.bias"]


def standardise(pixels):
    return (np.asarray(pixels, float) / 255 - 0.1307) / 0.3081


def rotate(x, positions):
    half_dim = x.shape[1] // 2
    angles = np.outer(positions, 10000.0 ** (-np.arange(half_dim) / half_dim))
    rotated = (x[:, :half_dim] + 1j * x[:, half_dim:]) * np.exp(1j * angles)
    return np.hstack([rotated.real, rotated.imag])


def blocks(w, x, heads, positions=None, visible=slice(None)):
    for name in sorted({key.split(".")[0] for key in w if key.startswith("block")}):
        qkv = np.split(
            linear(w, f"{name}.qkv", norm(w, f"{name}.norm1", x)), 3 * heads, axis=1
        )
        head_outputs = []
        for head in range(heads):
            query, key, value = qkv[head::heads]
            if positions is not None:
                query, key = rotate(query, positions), rotate(key, positions)
            head_outputs.append(
                softmax(query @ key[visible].T / math.sqrt(key.shape[1]))
                @ value[visible]
            )
        x = x + linear(w, f"{name}.out", np.hstack(head_outputs))
        hidden = gelu(linear(w, f"{name}.ff1", norm(w, f"{name}.norm2", x)))
        x = x + linear(w, f"{name}.ff2", hidden)
    return x


def dense_forward(w, x):
    for layer in range(1, len(w) // 2):
        x = np.maximum(linear(w, f"fc{layer}", x), 0)
    return linear(w, f"fc{len(w) // 2}", x)


def digit_mlp(w, pixels):
    return dense_forward(w, standardise(pixels))


def cnn_features(w, pixels):
    x = standardise(pixels).reshape(1, 28, 28)
    for name in ("conv1", "conv2"):
        kernel, size = w[f"{name}.weight"], x.shape[1]
        padded = np.pad(x, ((0, 0), (1, 1), (1, 1)))
        x = w[f"{name}.bias"][:, None, None]
        for r, c in np.ndindex(3, 3):
            x = x + np.tensordot(
                kernel[:, :, r, c], padded[:, r : r + size, c : c + size], 1
            )
        x = np.maximum(x, 0).reshape(-1, size // 2, 2, size // 2, 2).max(axis=(2, 4))
    return np.maximum(linear(w, "fc1", x.ravel()), 0)


def digit_cnn(w, pixels):
    return linear(w, "fc2", cnn_features(w, pixels))


def digit_vit(w, pixels):
    patches = standardise(pixels).reshape(4, 7, 4, 7).swapaxes(1, 2).reshape(16, 49)
    x = blocks(w, linear(w, "embed", patches) + w["pos"], heads=2)
    return linear(w, "head", norm(w, "norm", x.mean(axis=0)))


def sequence(w, tokens, positions, visible=slice(None), heads=8):
    x = blocks(
        w, linear(w, "embed", np.asarray(tokens, float)), heads, positions, visible
    )
    return linear(w, "head2", gelu(linear(w, "head1", norm(w, "norm", x).mean(axis=0))))
