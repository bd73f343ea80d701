"""Exact-size dataset splits and a check for data leakage between them.

No split shuffles the table. Each computes its boundary keys and is then a plain projection that
any downstream job can recompute. ``id_column`` must be unique and non-null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from sparkfit.functions.draws import random_key
from sparkfit.functions.expressions import category_key, constant, quoted, text
from sparkfit.operators.quantiles import RankIndex
from sparkfit.runtime.frames import aliased_columns

RATIO_TOLERANCE = 1e-6
COPIES_PER_BLOCK = 10_000


class SplitResult(NamedTuple):
    """The input rows with an added ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]

    def part(self, name: str) -> DataFrame:
        """Return the rows of the named split."""
        return self.rows.filter(f"split = {text(name)}")


def _to_fraction(share: float) -> Fraction:
    """Convert a ratio to a fraction to avoid float error, so 10% of 30 rows is exactly 3."""
    return Fraction(share).limit_denominator(10**9)


def _apportion(total: int, sizes: Mapping[str, int]) -> dict[str, int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    total_size = sum(sizes.values()) or 1
    quotas = {name: total * size // total_size for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(total * sizes[name] % total_size), name)
    )
    for name in by_remainder[: total - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


class _StratifiedSplitter:
    """Divides each stratum into splits of given sizes, ordered by a unique integer key."""

    def __init__(self, df: DataFrame, key: str, stratum: str = "''"):
        self._rows = df
        self._key = key
        self._stratum = stratum
        self._index = RankIndex(
            df.selectExpr(f"{stratum} AS grp", f"bigint({key}) AS value")
        )
        self.sizes = self._index.sizes
        self.total = sum(self.sizes.values())

    def part_number(self, split_sizes: Mapping[str, Sequence[int]]) -> str:
        """Build the SQL for a row's 0-based split index, given the split sizes of each stratum."""
        if not self.sizes:
            return "0"
        starts = {name: list(accumulate(split_sizes[name]))[:-1] for name in self.sizes}
        boundary_keys = self._index.values_at(
            {
                name: [rank for rank in starts[name] if rank < size]
                for name, size in self.sizes.items()
            }
        )
        indicators = ["0"]
        for ranks in zip(*starts.values()):
            by_stratum = {
                name: boundary_keys.get((name, rank))
                for name, rank in zip(starts, ranks)
            }
            boundary_key = (
                f"{constant(by_stratum, 'map<string, bigint>')}[{self._stratum}]"
            )
            indicators.append(f"IF({self._key} >= {boundary_key}, 1, 0)")
        return f"({' + '.join(indicators)})"

    def split(
        self, names: Sequence[str], split_sizes: Mapping[str, Sequence[int]]
    ) -> SplitResult:
        split_expr = (
            f"{constant(list(names), 'array<string>')}[{self.part_number(split_sizes)}]"
        )
        sizes = {
            name: sum(counts[i] for counts in split_sizes.values())
            for i, name in enumerate(names)
        }
        return SplitResult(self._rows.selectExpr("*", f"{split_expr} AS split"), sizes)


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a 64-bit surrogate key by hashing each row's content and its index among duplicates.

    Duplicates are interchangeable, so the result does not depend on row order. They are counted
    before the shuffle, and large groups are rebalanced in blocks before exploding to avoid skew.
    """
    columns = [quoted(column) for column in df.columns]
    last_index = f"least(_first + {COPIES_PER_BLOCK}, _copies) - 1"
    # xxhash64 skips nulls, so serialize to JSON to preserve which column each value belongs to.
    row_id = f"xxhash64(to_json(struct({', '.join(columns)})), _copy)"
    return (
        df.groupBy(*columns)
        .agg(*aliased_columns(_copies="count(*)"))
        .selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {COPIES_PER_BLOCK})) AS _first"
        )
        .hint("rebalance")
        .selectExpr("*", f"explode(sequence(_first, {last_index})) AS _copy")
        .selectExpr(*columns, f"{row_id} AS {quoted(name)}")
    )


def three_way_split(
    df: DataFrame,
    id_column: str,
    stratify_by: str | None,
    ratios: Sequence[float] = (0.8, 0.1, 0.1),
    seed: int = 42,
) -> SplitResult:
    """Randomly split rows into ``train``, ``val`` and ``test`` by the given ratios.

    The test set is sampled first and the validation set from the remainder, with both sizes rounded
    up. In both steps, each class of ``stratify_by`` is sampled proportionally to within one row.
    """
    if len(ratios) != 3 or min(ratios) < 0 or abs(sum(ratios) - 1) >= RATIO_TOLERANCE:
        raise ValueError(
            f"the three ratios must be non-negative and sum to 1, not {ratios}"
        )
    train_ratio, val_ratio, test_ratio = map(_to_fraction, ratios)
    stratum = category_key("class", quoted(stratify_by)) if stratify_by else "''"
    splitter = _StratifiedSplitter(
        df, random_key(f"split:{seed}", quoted(id_column)), stratum
    )
    n_test = _apportion(math.ceil(splitter.total * test_ratio), splitter.sizes)
    remaining = {name: size - n_test[name] for name, size in splitter.sizes.items()}
    val_fraction = val_ratio / (train_ratio + val_ratio) if val_ratio else 0
    n_val = _apportion(math.ceil(sum(remaining.values()) * val_fraction), remaining)
    split_sizes = {
        name: (remaining[name] - n_val[name], n_val[name], n_test[name])
        for name in remaining
    }
    return splitter.split(("train", "val", "test"), split_sizes)


def holdout_split(
    df: DataFrame, id_column: str, test_size: int | float, seed: int = 42
) -> SplitResult:
    """Hold out a random ``test`` set. ``test_size`` is a row count or a fraction (rounded up)."""
    splitter = _StratifiedSplitter(df, random_key(f"holdout:{seed}", quoted(id_column)))
    n_test = (
        test_size
        if isinstance(test_size, int)
        else math.ceil(splitter.total * _to_fraction(test_size))
    )
    if not 0 <= n_test < splitter.total:
        raise ValueError(
            f"holding out {n_test} of {splitter.total} rows leaves none to train on"
        )
    return splitter.split(("train", "test"), {"": (splitter.total - n_test, n_test)})


def ordered_split(
    df: DataFrame, id_column: str, train_ratio: float = 0.8
) -> SplitResult:
    """Assign the first rows by integer id to ``train`` (rounded down) and the rest to ``test``."""
    if not 0 <= train_ratio <= 1:
        raise ValueError("the training share lies between 0 and 1")
    splitter = _StratifiedSplitter(df, quoted(id_column))
    n_train = math.floor(splitter.total * _to_fraction(train_ratio))
    return splitter.split(("train", "test"), {"": (n_train, splitter.total - n_train)})


def with_folds(df: DataFrame, id_column: str, n_folds: int = 10) -> DataFrame:
    """Add ``fold``, contiguous by integer id. Any remainder adds one row to each leading fold."""
    splitter = _StratifiedSplitter(df, quoted(id_column))
    if not 2 <= n_folds <= splitter.total:
        raise ValueError(f"cannot cut {splitter.total} rows into {n_folds} folds")
    base_size, remainder = divmod(splitter.total, n_folds)
    sizes = [base_size + (fold < remainder) for fold in range(n_folds)]
    return df.selectExpr("*", f"{splitter.part_number({'': sizes})} AS fold")


def find_split_overlap(
    df: DataFrame,
    content: Sequence[str],
    id_column: str,
    label_column: str,
    split_column: str = "split",
    split_names: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Detect leakage by returning one row per distinct ``content`` found in multiple splits.

    The result has ``first_<split>_id`` and ``<split>_rows`` for each split, plus ``labels_differ``.
    Rows are grouped by SHA-256 digest, so only 32 bytes of each distinct row are shuffled.
    """
    row_id = quoted(id_column)
    label = quoted(label_column)
    split = quoted(split_column)
    digest = f"unhex(sha2(to_json(struct({', '.join(map(quoted, content))})), 256))"
    predicates = {name: f"{split} = {text(name)}" for name in split_names}
    first_ids = {
        f"first_{name}_id": f"min(IF({predicates[name]}, {row_id}, NULL))"
        for name in split_names
    }
    counts = {
        f"{name}_rows": f"count_if({predicate})"
        for name, predicate in predicates.items()
    }
    labels_differ = f"coalesce(min({label}) != max({label}), FALSE)"
    return (
        df.filter(" OR ".join(predicates.values()))
        .groupBy(*aliased_columns(_digest=digest))
        .agg(*aliased_columns(**first_ids, **counts, labels_differ=labels_differ))
        .filter(" + ".join(f"int({quoted(count)} > 0)" for count in counts) + " > 1")
        .drop("_digest")
    )
