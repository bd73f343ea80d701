"""End-to-end pipeline that trains a classifier on a CSV file, saves it and scores every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from sparkfit.functions.expressions import constant, quoted, array_from_columns
from sparkfit.operators.features.cleaning import (
    ClipperModel,
    ImputerModel,
    NonFiniteToNull,
    RobustCleaner,
)
from sparkfit.operators.features.stage import (
    FeatureEstimator,
    FeatureTransformer,
    resolve_columns,
)
from sparkfit.operators.linear.softmax import SoftmaxModel, SoftmaxRegression
from sparkfit.operators.splits import three_way_split, with_row_ids
from sparkfit.runtime.folders import Folder
from sparkfit.runtime.frames import collect_bounded, aliased_columns, staged
from sparkfit.sources.csv_files import CsvLoader

MAX_CLASSES = 1000


def _with_numeric_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Copy features to temporary columns (finite double or null); return the result and names."""
    temp_columns = [f"_feature_{i}" for i in range(len(features))]
    casts = (
        f"double({quoted(name)}) AS {alias}"
        for name, alias in zip(features, temp_columns)
    )
    return (
        NonFiniteToNull(temp_columns).transform(df.selectExpr("*", *casts)),
        temp_columns,
    )


@dataclass
class TableModel(FeatureTransformer):
    """Adds ``probabilities`` for the ``classes``, and the most probable class as ``prediction``.

    Applies the same preprocessing as in training and leaves the input columns unchanged.
    """

    features: Sequence[str]
    classes: Sequence[str]
    fills: dict[str, float]
    bounds: dict[str, list[float]]
    coefficients: Sequence[Sequence[float]] = ()

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add ``_inputs``, the vector of imputed and clipped features."""
        numeric_df, temp_columns = _with_numeric_features(df, self.features)
        aliases = dict(zip(self.features, temp_columns))
        for stage_cls, params in (
            (ImputerModel, self.fills),
            (ClipperModel, self.bounds),
        ):
            stage = stage_cls({aliases[name]: value for name, value in params.items()})
            numeric_df = stage.transform(numeric_df)
        return numeric_df.selectExpr(
            *map(quoted, df.columns), f"{array_from_columns(temp_columns)} AS _inputs"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        n_classes = len(self.classes)
        softmax = SoftmaxModel(
            "_inputs", n_classes, 1, range(n_classes), self.coefficients
        )
        prediction = (
            f"{constant(list(self.classes), 'array<string>')}[prediction] AS prediction"
        )
        scored_df = softmax.transform(self.with_inputs(df))
        return scored_df.selectExpr(
            *map(quoted, df.columns), "probabilities", prediction
        )


@dataclass
class TableClassifier(FeatureEstimator):
    """Softmax regression on numeric features, for a non-null target of any type.

    Missing and non-finite values are imputed with the feature's median, or 0 if it has none.
    Fractional features are then clipped to 1.5 IQR beyond their quartiles; integer features are not.
    """

    features: Sequence[str]
    target: str

    def _fit(self, df: DataFrame) -> TableModel:
        label = f"string({quoted(self.target)})"
        labels = collect_bounded(
            df.selectExpr(label).distinct(), MAX_CLASSES, "classes"
        )
        classes = sorted(labels.column(0).to_pylist())
        numeric_df, temp_columns = _with_numeric_features(df, self.features)
        imputer, clipper = RobustCleaner(temp_columns).fit(numeric_df).stages
        fractional = resolve_columns(df, None, kinds=FractionalType)
        pairs = list(zip(self.features, temp_columns))
        model = TableModel(
            list(self.features),
            classes,
            {name: imputer.fills[alias] or 0.0 for name, alias in pairs},
            {
                name: clipper.bounds.get(alias, [0, 0])
                for name, alias in pairs
                if name in fractional
            },
        )
        class_index = f"array_position({constant(classes, 'array<string>')}, {label}) - 1 AS class"
        train_df = model.with_inputs(df).selectExpr("_inputs", class_index)
        softmax = SoftmaxRegression("_inputs", "class", len(classes)).fit(train_df)
        model.coefficients = softmax.coefficients
        return model


def train_from_csv(
    path: str,
    target: str,
    output_dir: Folder,
    features: Sequence[str] | None = None,
    validate: bool = True,
    rules: Mapping[str, str] | None = None,
    seed: int = 42,
) -> DataFrame:
    """Load and validate CSV files with headers, fit a ``TableClassifier``, and score every row.

    No id column is required. ``features`` defaults to all columns except the target. Labelled rows
    get a stratified 80/10/10 split; the rest are marked ``unlabelled``. The result has ``inputs``,
    ``label``, ``split``, ``probabilities`` and ``prediction``. It is written to ``output_dir``,
    along with the ``model`` and a report of null counts and holdout loss and accuracy.
    """
    loader = CsvLoader(
        path, target, features, keep_unlabelled=True, validate=validate, rules=rules
    )
    load_result = loader.load(output_dir.spark)
    features = [name for name in load_result.rows.columns if name != target]
    label = f"nullif(string({quoted(target)}), '') AS _label"
    df = staged(
        with_row_ids(load_result.rows.selectExpr(*map(quoted, features), label), "_id")
    )

    # Pack the features into a struct so their names cannot collide with the splitter's columns.
    packed_df = df.selectExpr(
        f"struct({', '.join(map(quoted, features))}) AS own", "_label", "_id"
    )
    split = three_way_split(
        packed_df.filter("_label IS NOT NULL"), "_id", "_label", seed=seed
    )
    train_df = split.part("train").select("own.*", "_label")
    TableClassifier(features, "_label").fit(train_df).save((output_dir / "model").path)
    model = TableModel.load((output_dir / "model").path)

    unlabelled_df = packed_df.filter("_label IS NULL").selectExpr(
        "*", "'unlabelled' AS split"
    )
    combined_df = split.rows.union(unlabelled_df).selectExpr(
        "own.*", "_label", "split AS _split"
    )
    columns = (
        f"{array_from_columns(features)} AS inputs",
        "_label AS label",
        "_split AS split",
    )
    scored_df = model.transform(combined_df).selectExpr(
        *columns, "probabilities", "prediction"
    )
    predictions_df = output_dir.write_table("predictions", scored_df)

    class_index = (
        f"int(array_position({constant(model.classes, 'array<string>')}, label)) - 1"
    )
    holdout_groups = predictions_df.filter("split IN ('val', 'test')").groupBy("split")
    metrics_df = holdout_groups.agg(
        *aliased_columns(
            loss=f"avg(-ln(greatest(get(probabilities, {class_index}), 1e-300D)))",
            accuracy="avg(int(prediction = label))",
        )
    )
    by_split = {
        row.pop("split"): row
        for row in collect_bounded(metrics_df, 2, "splits").to_pylist()
    }
    output_dir.report(null_counts=load_result.null_counts, **by_split)
    return predictions_df
