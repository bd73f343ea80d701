"""Tests for feature pipeline stages against hand-computed results."""

import math
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel

from sparkfit.operators.features import (
    Clipper,
    CorrelationSelector,
    Imputer,
    Interactions,
    MinMaxScaler,
    RankEncoder,
    RobustCleaner,
    TargetEncoder,
    VarianceSelector,
)
from tests.helpers import assert_rows_equal, plan_of, collect_tuples

NAN, INF = math.nan, math.inf


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("median", 2.5), ("mean", 4.0), ("mode", 1.0), ("constant", -1.0)],
)
def test_imputer_fills_nulls_only(table, strategy, fill):
    values = [1.0, 2.0, 3.0, 10.0, NAN, INF]
    df = table("`a.b` double, empty int", [(value, None) for value in [*values, None]])
    imputed_df = Imputer(
        strategy=strategy, fill_value=-1, add_indicator=True
    ).fit_transform(df)
    empty_fill = fill if strategy == "constant" else None
    assert imputed_df.columns == [
        "a.b",
        "empty",
        "a.b_was_missing",
        "empty_was_missing",
    ]
    assert_rows_equal(
        imputed_df,
        [(v, empty_fill, False, True) for v in values]
        + [(fill, empty_fill, True, True)],
    )


def test_stages_select_columns_by_type_and_skip_missing_columns(table):
    df = table("id bigint, tiny tinyint, x float, word string", [(1, 2, 3.0, "w")])
    model = Imputer(exclude=["id"]).fit(df)
    assert model.fills == {"tiny": 2, "x": 3} and list(Clipper().fit(df).bounds) == [
        "x"
    ]
    assert_rows_equal(model.transform(table("x float", [(None,)])), [(3.0,)])


def test_stages_reject_unknown_options():
    with pytest.raises(ValueError, match="strategy"):
        Imputer(strategy="guess")
    with pytest.raises(ValueError, match="method"):
        Clipper(method="sigma")


def test_clipper_uses_nearest_rank_quartiles(table):
    cases = {1.0: 1.0, 2.0: 2.0, 3.0: 3.0, 100.0: 4.5, -INF: 0.5, NAN: NAN, None: None}
    clipped_df = Clipper(count_column="n").fit_transform(
        table("a double", [(v,) for v in cases])
    )
    assert_rows_equal(
        clipped_df,
        [(expected, int(value in (100.0, -INF))) for value, expected in cases.items()],
    )


def test_cleaner_matches_imputer_then_clipper_for_any_null_fraction(table):
    values = [7.0, -2.0, 30.0, 4.0, NAN, 1.0, 4.0, INF, 11.0, 0.5, -9.0, 2.0]
    columns = [f"first_{non_null_count}" for non_null_count in range(len(values) + 1)]
    data = [
        [v if i < n else None for n in range(len(columns))]
        for i, v in enumerate(values)
    ]
    data = table(", ".join(f"{name} double" for name in columns), data)
    pipeline_model = Pipeline(stages=[Imputer(columns), Clipper(columns)]).fit(data)
    assert RobustCleaner(columns).fit(data).stages == pipeline_model.stages


def test_scaler_does_not_clamp_and_handles_constant_columns(table):
    schema = "a int, flat double, empty double"
    model = MinMaxScaler().fit(table(schema, [(0, 7.0, NAN), (10, 7.0, None)]))
    scaled_df = model.transform(
        table(schema, [(5, 9.0, 1.0), (20, -INF, NAN), (None, None, INF)])
    )
    assert_rows_equal(
        scaled_df, [(0.5, 0.0, None), (2.0, -INF, NAN), (None, None, INF)]
    )


def test_interactions_do_not_overflow(table):
    df = table("a tinyint, b tinyint", [(100, 3), (None, 2)])
    expanded_df = Interactions(["a", "b"], degree=3, include_bias=True).transform(df)
    assert expanded_df.columns[2:] == [
        "a_x_b",
        "a_pow2",
        "a_pow3",
        "b_pow2",
        "b_pow3",
        "bias",
    ]
    assert_rows_equal(
        expanded_df,
        [(100, 3, 300, 1e4, 1e6, 9, 27, 1), (None, 2, None, None, None, 4, 8, 1)],
    )


def test_variance_and_correlation_selectors(table):
    data = [(i, 0.1, i / 100, -i, i % 2, i, None) for i in range(4)]
    schema = (
        "y int, flat double, faint double, down int, zigzag int, up int, empty double"
    )
    data = table(schema, data)
    variance_model = VarianceSelector(exclude=["y"]).fit(data)
    assert variance_model.transform(data).columns == ["y", "down", "zigzag", "up"]
    assert (variance_model.scores["flat"], variance_model.scores["empty"]) == (
        [4, 0],
        [0, None],
    )
    correlation_model = CorrelationSelector("y", keep=2).fit(data)
    assert list(correlation_model.scores) == [
        "faint",
        "down",
        "up",
        "zigzag",
        "flat",
        "empty",
    ]
    assert correlation_model.transform(data).columns == ["y", "faint", "down"]


def test_target_encoder_smooths_and_distinguishes_null_from_empty_string(table):
    train_df = table(
        "c string, y int", [("A", 1), ("A", 1), ("A", 0), (None, 0), ("B", None)]
    )
    test_df = table("c string", [("A",), (None,), ("",), ("B",), ("a",)])
    encoded_df = TargetEncoder(["c"], "y").fit(train_df).transform(test_df)
    assert_rows_equal(
        encoded_df, [("A", 0.625), (None, 0.25), ("", 0.5), ("B", 0.5), ("a", 0.5)]
    )
    min_rows_model = TargetEncoder(["c"], "y", smoothing=0, min_rows=2).fit(train_df)
    assert_rows_equal(
        min_rows_model.transform(test_df.limit(2)), [("A", 2 / 3), (None, 0.5)]
    )
    with pytest.raises(ValueError, match="labelled rows"):
        TargetEncoder(["c"], "y").fit(train_df.filter("y IS NULL"))


def test_rank_encoder_sorts_by_native_column_type(table):
    schema = "n bigint, x double, word string"
    rows = [
        (10, -1.5, "b"),
        (2, 10.0, "B"),
        (-(2**62), 2.0, "é"),
        (1 - 2**62, 2.0, None),
    ]
    model = RankEncoder(["n", "x", "word"]).fit(table(schema, rows))
    expected = [(3, 0, 1), (2, 2, 0), (0, 1, 2), (1, 1, None), (None, None, None)]
    assert_rows_equal(
        model.transform(table(schema, [*rows, (7, 7.0, "new")])), expected
    )
    assert model.distinct == {"n": 4, "x": 3, "word": 3}


def test_target_encoder_handles_skew_when_vocabulary_is_too_large_to_broadcast(spark):
    df = spark.range(9000).selectExpr(
        "id", "IF(id % 2 = 0, -1, id DIV 4) AS c", "id % 3 AS y"
    )
    broadcast_model = TargetEncoder(["c"], "y").fit(df.filter("id < 8000"))
    sort_merge_df = replace(broadcast_model, broadcast_bytes=0).transform(df)
    assert "SortMergeJoin" in plan_of(sort_merge_df)
    assert "SortMergeJoin" not in plan_of(broadcast_model.transform(df))
    assert_rows_equal(sort_merge_df, collect_tuples(broadcast_model.transform(df)))


def test_stages_round_trip_through_save_and_load(table, folder):
    data = [
        (1.0, "a", "p", 0),
        (None, "b", "q", 1),
        (3.0, None, "q", 1),
        (90.0, "a", "r", 0),
    ]
    data = table("x double, c string, d string, y int", data).selectExpr(
        "*", "1 AS flat"
    )
    stages = [
        Imputer(["x"], add_indicator=True),
        Clipper(["x"]),
        MinMaxScaler(["x"]),
        TargetEncoder(["c"], "y"),
        RankEncoder(["d"]),
        Interactions(["x", "d"]),
        VarianceSelector(["flat", "x"]),
    ]
    Pipeline(stages=stages).save((folder / "unfitted").path)
    model = Pipeline.load((folder / "unfitted").path).fit(data)
    model.save((folder / "fitted").path)
    result_df = PipelineModel.load((folder / "fitted").path).transform(data)
    assert "flat" not in result_df.columns
    assert_rows_equal(result_df, collect_tuples(model.transform(data)), tolerance=0)
