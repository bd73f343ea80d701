"""SQL expressions that convert model outputs to class labels, probabilities and losses."""

from __future__ import annotations

from sparkfit.functions.expressions import bind_once


def argmax(values: str) -> str:
    """Return the 0-based index of an array's maximum, taking the first on ties."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def _shifted_exp_sum(logits: str, max_logit: str) -> str:
    return (
        f"aggregate({logits}, 0D, (_sum, _logit) -> _sum + exp(_logit - {max_logit}))"
    )


def softmax(logits: str) -> str:
    """Convert an array of logits to probabilities. Numerically stable for large logits."""
    probs = f"transform({logits}, _each -> exp(_each - _top) / _total)"
    normalized = bind_once("_total", _shifted_exp_sum(logits, "_top"), probs)
    return bind_once("_top", f"array_max({logits})", normalized)


def cross_entropy(logits: str, label: str) -> str:
    """Compute the label's negative log softmax probability, which is finite for finite logits."""
    loss = f"_top - {logits}[int({label})] + ln({_shifted_exp_sum(logits, '_top')})"
    return bind_once("_top", f"array_max({logits})", loss)


def is_positive(value: str) -> str:
    """Return class 1 if the value is greater than 0, otherwise class 0."""
    return f"int({value} > 0)"


def sign(value: str) -> str:
    """Return the sign of a margin as class -1, 0 or 1."""
    return f"int(signum({value}))"
