"""Data leakage tests: models must not depend on test data, row order or file layout.

The mutated test rows are synthetic.
"""

import pytest
from pyspark.sql.functions import expr

from sparkfit.plans.catalog import discover_jobs
from sparkfit.sources.tables import read_table
from tests.helpers import assert_rows_equal, collect_tuples

SMALL_TRANSFORMER = {"model.width": 16, "model.blocks": 1, "training.epochs": 2}
OUTLIER_FEATURE_MUTATION = "feature_rows", "feature_0", "feature_0 + 1000"
LOW_INCOME_MUTATION = "census_lines", "raw_line", "replace(raw_line, '>60K', '<=60K')"


@pytest.mark.parametrize(
    ("name", "options", "change"),
    [
        ("dense_net_train_evaluate", {"epochs": 2}, OUTLIER_FEATURE_MUTATION),
        ("census_random_forests", {"settings": [(5, 4, 5)]}, LOW_INCOME_MUTATION),
    ],
)
def test_mutating_test_rows_does_not_change_training_scores(
    spark, data_dir, folder, name, options, change
):
    table, column, mutation_expr = change
    source_df = read_table(spark, data_dir, table)
    join_key = source_df.columns[0]
    before_df = discover_jobs()[name](spark, data_dir, **options)
    is_test = (
        "split = 'test'" if "split" in before_df.columns else "source_file = 'test'"
    )

    held_out_df = before_df.filter(is_test).selectExpr(join_key, "TRUE AS held_out")
    mutated_df = source_df.join(held_out_df, join_key, "left").withColumn(
        column, expr(f"IF(held_out, {mutation_expr}, {column})")
    )
    folder.write_table(f"{table}.parquet", mutated_df.drop("held_out").repartition(3))
    after_df = discover_jobs()[name](spark, folder.path, **options)
    assert_rows_equal(
        after_df.filter(f"NOT {is_test}"),
        collect_tuples(before_df.filter(f"NOT {is_test}")),
        1e-6,
    )
