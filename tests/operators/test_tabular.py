"""End-to-end tests from a CSV file without row IDs to predictions, using synthetic data."""

import pytest

from sparkfit.operators import splits
from sparkfit.operators.tabular import TableModel, train_from_csv
from tests.helpers import assert_rows_equal, collect_tuples


def test_row_ids_are_unique_and_order_independent(table, monkeypatch):
    monkeypatch.setattr(splits, "COPIES_PER_BLOCK", 4)
    rows = [(1, None), (None, 1), *[(2, 2)] * 9]
    df = splits.with_row_ids(table("a int, b int", rows), "id")
    reversed_df = splits.with_row_ids(table("a int, b int", rows[::-1]), "id")
    assert df.select("id").distinct().count() == len(rows)
    assert_rows_equal(df.drop("id"), rows)
    assert_rows_equal(df, collect_tuples(reversed_df))


def test_train_from_csv_handles_special_column_names_and_all_null_feature(
    spark, table, folder, tmp_path
):
    lines = [
        f"{n},{n % 3 / 2},,{'big' if n > 30 else 'small' if n else ''}"
        for n in range(61)
    ]
    (tmp_path / "sizes.csv").write_text(
        "\n".join(["the size,split,no.value,kind", *lines])
    )
    path = str(tmp_path / "sizes.csv")
    predictions_df = train_from_csv(path, "kind", folder / "run")
    expected_counts = [("train", 48), ("val", 6), ("test", 6), ("unlabelled", 1)]
    assert_rows_equal(predictions_df.groupBy("split").count(), expected_counts)
    assert predictions_df.filter("prediction != label").count() <= 2

    model = TableModel.load((folder / "run" / "model").path)
    assert model.classes == ["big", "small"]
    assert model.fills["no.value"] == 0 and list(model.bounds) == ["split"]
    unseen_df = table(
        "`no.value` int, split double, `the size` int", [(None, None, 55)]
    )
    assert model.transform(unseen_df).first().prediction == "big"
    with pytest.raises(ValueError, match="positive fails"):
        train_from_csv(
            path, "kind", folder / "strict", rules={"positive": "`the size` > 0"}
        )
