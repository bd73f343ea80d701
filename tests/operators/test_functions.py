"""Tests for SQL expression builders using hand-computed results and edge cases."""

import datetime
import math

import numpy as np
import pytest

from sparkfit.functions import draws, expressions, images, scores
from sparkfit.functions.dates import decimal_year_to_date
from tests.helpers import assert_rows_equal, to_sorted_pandas, collect_tuples

NAN, INF = math.nan, math.inf


def test_literals_preserve_exact_values(spark):
    numbers = [0.1, -2.5e-300, 5e-324, 1.7976931348623157e308, INF, -INF, NAN, None]
    strings = ["it's", "back\\slash", "${spark.app.name}", 'tab\t"quote"\n', "größe 试"]
    array_literals = map(
        expressions.constant, (numbers, strings), ("array<double>", "array<string>")
    )
    scalar_literals = [
        *map(expressions.number, numbers),
        *map(expressions.text, strings),
    ]
    row = spark.range(1).selectExpr(*array_literals, *scalar_literals).first()
    assert_rows_equal(
        [tuple(row)], [(numbers, strings, *numbers, *strings)], tolerance=0
    )


def test_clamp_preserves_null_and_nan(table):
    df = table("x double", [(-INF,), (0.5,), (9.0,), (INF,), (NAN,), (None,)])
    expected = [(0.0,), (0.5,), (1.0,), (1.0,), (NAN,), (None,)]
    assert_rows_equal(df.selectExpr(expressions.clamp("x", 0, 1)), expected)


def test_array_from_columns_supports_special_characters_and_bias(table):
    df = table("`a.b` tinyint, `c d-e` double", [(1, 2.5)])
    assert collect_tuples(
        df.selectExpr(expressions.array_from_columns(df.columns, bias=True))
    ) == [([1, 2.5, 1],)]


def test_decimal_year_to_date_uses_exact_decimal_digits(table):
    dates = {2012.917: "2012-12-01", 2012.5: "2012-07-02", 2013.0: "2013-01-01"}
    dates |= {2013.6: "2013-08-08", 1900.999: "1900-12-31", 2000.163: "2000-02-29"}
    cases = [
        (year, datetime.date.fromisoformat(iso_date))
        for year, iso_date in dates.items()
    ]
    cases += [(invalid_year, None) for invalid_year in (None, NAN, INF, -5.0, 1e300)]
    df = table("y double", [case[:1] for case in cases])
    assert_rows_equal(df.selectExpr("y", decimal_year_to_date("y")), cases)


def test_scores_handle_large_logits_and_ties(table):
    df = table(
        "z array<double>, y int", [([0.0, 2000.0], 0), ([3.0, 3.0], 1), (None, 0)]
    )
    assert_rows_equal(
        df.selectExpr(
            scores.softmax("z"), scores.argmax("z"), scores.cross_entropy("z", "y")
        ),
        [([0.0, 1.0], 1, 2000.0), ([0.5, 0.5], 0, math.log(2)), (None, None, None)],
    )


def test_is_complete_image_rejects_missing_pixels(table):
    cases = [([0, 1, 2, 3], True), ([0, None, 2, 3], False), ([0], False)]
    cases += [([], False), (None, False)]
    df = table("p array<smallint>", [case[:1] for case in cases])
    assert_rows_equal(df.selectExpr("p", images.is_complete_image("p", side=2)), cases)


def test_patches_tile_the_image():
    expected = [[0, 1, 4, 5], [2, 3, 6, 7], [8, 9, 12, 13], [10, 11, 14, 15]]
    assert images.patch_layout(4, 2) == expected
    with pytest.raises(ValueError, match="does not divide"):
        images.normalized_patches("p", 28, 5)


def test_random_draws_depend_only_on_key_and_stream(spark):
    columns = {
        "u": draws.uniform("one", "id"),
        "v": draws.uniform("two", "id"),
        "z": draws.normal("one", "id"),
        "pick": draws.categorical("array(0.2D, 0D, 0.8D)", 3, "three", "id"),
    }
    select_exprs = [f"{sql} AS {name}" for name, sql in columns.items()]
    samples = to_sorted_pandas(
        spark.range(20_000).selectExpr("id", *select_exprs), "id"
    )
    assert samples.equals(
        to_sorted_pandas(
            spark.range(20_000).repartition(3).selectExpr("id", *select_exprs), "id"
        )
    )
    assert np.abs(samples.corr() - np.eye(5)).max(axis=None) < 0.03
    assert np.histogram(samples.u, 4, (0, 1))[0] == pytest.approx([5000] * 4, rel=0.05)
    assert (samples.z.mean(), samples.z.std(), samples.z.kurt()) == pytest.approx(
        (0, 1, 0), abs=0.1
    )
    assert np.bincount(samples.pick) == pytest.approx([4000, 0, 16_000], rel=0.05)
