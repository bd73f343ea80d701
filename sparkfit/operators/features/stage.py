"""Base classes for built-in and user-defined feature stages.

A stage is a dataclass whose fields hold its parameters or fitted state. Fields are saved and loaded
with the stage: JSON values in one small file, and DataFrames as Parquet tables alongside it::

    @dataclass
    class Shift(FeatureTransformer):
        amount: float

        def _transform(self, df):
            return df.withColumn("x", df.x + self.amount)
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from sparkfit.functions.expressions import quoted
from sparkfit.runtime.folders import Folder

STATE_FILE = "state.json"


class _StageWriter(MLWriter):
    def __init__(self, stage: _Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        folder = Folder(self.sparkSession, path)
        stage_class = type(self._stage)
        # Pipeline loading resolves each stage's class from this entry in the standard metadata file.
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "uid": self._stage.uid,
        }
        folder.write_json("metadata/part-00000", metadata, indent=None)
        values, tables = {}, {}
        for field in dataclasses.fields(self._stage):
            value = getattr(self._stage, field.name)
            if isinstance(value, DataFrame):
                tables[field.name] = folder.write_table(
                    field.name, value
                ).schema.toDDL()
            else:
                values[field.name] = value
        folder.write_json(STATE_FILE, {"values": values, "tables": tables})


class _StageReader(MLReader):
    def __init__(self, stage_class: type):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> _Stage:
        folder = Folder(self.sparkSession, path)
        state = folder.read_json(STATE_FILE)
        tables = {
            name: self.sparkSession.read.schema(schema).parquet((folder / name).path)
            for name, schema in state["tables"].items()
        }
        return self._stage_class(**state["values"], **tables)


class _Stage(MLReadable, MLWritable):
    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class FeatureTransformer(_Stage, Transformer):
    """A stateless stage or a fitted model. Implement ``_transform``."""


class FeatureEstimator(_Stage, Estimator):
    """A stage fitted on training data. Implement ``_fit`` to return a ``FeatureTransformer``."""

    def fit_transform(self, df: DataFrame) -> DataFrame:
        """Fit on ``df``, then transform it."""
        return self.fit(df).transform(df)


def resolve_columns(
    df: DataFrame,
    columns: Sequence[str] | None,
    exclude: Sequence[str] = (),
    kinds: type | tuple[type, ...] = NumericType,
) -> list[str]:
    """Return ``columns`` if set, otherwise all columns of the given types not in ``exclude``."""
    if columns is not None:
        return list(columns)
    fields = df.schema.fields
    return [
        f.name
        for f in fields
        if isinstance(f.dataType, kinds) and f.name not in exclude
    ]


def project(
    df: DataFrame,
    replacements: Mapping[str, str],
    additions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``replacements`` to existing columns and append ``additions`` in a single projection."""
    output_exprs = {
        name: replacements.get(name, quoted(name)) for name in df.columns
    } | dict(additions or {})
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in output_exprs.items())
    )
