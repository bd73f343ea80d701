"""A fitted binary tree, and the SQL that sends rows down it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import (
    bind_once,
    constant,
    number,
    quoted,
    array_from_columns,
)

ROOT = 1
MAX_DEPTH = 62
# A tree up to this size becomes nested conditions. A larger one would outgrow what the JVM
# compiles well, and is walked through constant arrays.
MAX_INLINE_NODES = 127


class Node(NamedTuple):
    """A node's prediction and, unless it is a leaf, its split."""

    value: float | None
    feature: int | None = None
    threshold: float | None = None


def node_depth(node: int) -> int:
    """The depth of a node number; the root has 0."""
    return node.bit_length() - 1


def path_to(leaf: str) -> str:
    """SQL for the array of node numbers from the root down to a node."""
    return f"transform(sequence(length(bin({leaf})) - 1, 0, -1), _up -> shiftright({leaf}, _up))"


@dataclass(frozen=True)
class Tree:
    """Nodes by number, whose ``feature`` is a place in ``features``, the column names.

    From node n a value up to the threshold goes to 2n. Any other, null and NaN too, goes to 2n + 1.
    """

    features: Sequence[str]
    nodes: Mapping[int, Node]

    def __post_init__(self) -> None:
        splits = [at for at, node in self.nodes.items() if node.feature is not None]
        if set(self.nodes) != {
            ROOT,
            *(2 * at + side for at in splits for side in (0, 1)),
        }:
            raise ValueError(
                "a tree needs a root and exactly two children under every split"
            )
        if any(not 0 <= self.nodes[at].feature < len(self.features) for at in splits):
            raise ValueError("a split names a feature that does not exist")

    @classmethod
    def from_matrix(cls, features: Sequence[str], matrix: np.ndarray) -> Tree:
        """Read rows of node number, feature place (-1 at a leaf), threshold and prediction."""
        return cls(
            features,
            {
                int(at): (
                    Node(value) if feature < 0 else Node(value, int(feature), threshold)
                )
                for at, feature, threshold, value in matrix.tolist()
            },
        )

    def describe(self) -> dict:
        """The tree as JSON values."""
        nodes = [
            {"node": at, **node._asdict()} for at, node in sorted(self.nodes.items())
        ]
        return {"features": list(self.features), "nodes": nodes}

    @classmethod
    def from_description(cls, description: Mapping) -> Tree:
        """Rebuild what ``describe`` described."""
        nodes = {
            each["node"]: Node(*map(each.get, Node._fields))
            for each in description["nodes"]
        }
        return cls(description["features"], nodes)

    @property
    def depth(self) -> int:
        """The depth of the deepest node."""
        return node_depth(max(self.nodes))

    def pruned(self, depth: int) -> Tree:
        """The tree cut at a depth, which is the tree that growing to that depth gives."""
        return Tree(
            self.features,
            {
                at: node if node_depth(at) < depth else Node(node.value)
                for at, node in self.nodes.items()
                if node_depth(at) <= depth
            },
        )

    def leaf(self) -> str:
        """SQL for the number of the leaf that a row reaches."""
        return self.at_leaf({at: at for at in self.nodes}, "bigint")

    def prediction(self) -> str:
        """SQL for the value of the leaf that a row reaches."""
        return self.at_leaf(
            {at: node.value for at, node in self.nodes.items()}, "double"
        )

    def at_leaf(self, outputs: Mapping[int, float | None], data_type: str) -> str:
        """SQL for the entry of ``outputs`` at a row's leaf; null where there is none."""
        if len(self.nodes) <= MAX_INLINE_NODES:
            return f"CAST({self._nested(ROOT, outputs)} AS {data_type})"
        feature, threshold, left, right = self._lookups("_at")
        walk = (
            f"aggregate(array_repeat(0, {self.depth}), 0, "
            f"(_at, _level) -> IF(_x[{feature}] <= {threshold}, {left}, {right}))"
        )
        results = constant(
            [outputs.get(at) for at in sorted(self.nodes)], f"array<{data_type}>"
        )
        return f"{results}[{bind_once('_x', array_from_columns(self.features), walk)}]"

    def routed(
        self, rows: DataFrame, leaves: Sequence[int], name: str, many_rows: bool = True
    ) -> DataFrame:
        """Add the place in ``leaves`` of the leaf that each row reaches, or null for another leaf.

        A large tree is walked in one projection per level. Unlike a lambda these are compiled,
        which takes a second or so and pays only for ``many_rows``.
        """
        places = {at: place for place, at in enumerate(leaves)}
        own = [quoted(column) for column in rows.columns]
        here = quoted(name)
        if len(self.nodes) <= MAX_INLINE_NODES or not many_rows:
            return rows.selectExpr(*own, f"{self.at_leaf(places, 'int')} AS {here}")
        rows, level = rows.selectExpr(*own, f"0 AS {here}"), [ROOT]
        for _ in range(self.depth):
            splits = [self.nodes[at] for at in level]
            children = [
                (at, at) if node.feature is None else (2 * at, 2 * at + 1)
                for at, node in zip(level, splits)
            ]
            level = list(dict.fromkeys(chain.from_iterable(children)))
            position = {at: place for place, at in enumerate(level)}
            onward = constant(
                [position[at] for pair in children for at in pair], "array<int>"
            )
            feature = constant([node.feature or 0 for node in splits], "array<int>")
            threshold = constant([node.threshold for node in splits], "array<double>")
            goes_left = f"{array_from_columns(self.features)}[{feature}[{here}]] <= {threshold}[{here}]"
            rows = rows.selectExpr(
                *own, f"{onward}[2 * {here} + IF({goes_left}, 0, 1)] AS {here}"
            )
        results = constant([places.get(at) for at in level], "array<int>")
        return rows.selectExpr(*own, f"{results}[{here}] AS {here}")

    def _lookups(self, position: str) -> list[str]:
        """SQL for the feature, threshold and children at a position among the sorted nodes."""
        place = {at: row for row, at in enumerate(sorted(self.nodes))}
        table = [
            (
                (0, 0.0, row, row)
                if (node := self.nodes[at]).feature is None
                else (node.feature, node.threshold, place[2 * at], place[2 * at + 1])
            )
            for at, row in place.items()
        ]
        return [
            f"{constant(column, f'array<{kind}>')}[{position}]"
            for column, kind in zip(zip(*table), ("int", "double", "int", "int"))
        ]

    def _nested(self, at: int, outputs: Mapping[int, float | None]) -> str:
        node, output = self.nodes[at], outputs.get(at)
        if node.feature is not None:
            goes_left = f"double({quoted(self.features[node.feature])}) <= {number(node.threshold)}"
            left = self._nested(2 * at, outputs)
            right = self._nested(2 * at + 1, outputs)
            return f"IF({goes_left}, {left}, {right})"
        if output is None:
            return "NULL"
        return str(output) if isinstance(output, int) else number(output)
