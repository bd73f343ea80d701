"""Test that logistic and softmax jobs converge and census models beat the majority baseline."""

import math
from itertools import product

import numpy as np
import pytest

from sparkfit.plans import census
from sparkfit.plans.catalog import get_result_queries
from sparkfit.sources.tables import FLOWER_MEASURES
from tests.brute_force import linear
from tests.helpers import to_sorted_pandas


@pytest.fixture(scope="module")
def calls(query):
    """Return the IDs, encoded features and labels of the valid campaign contacts."""
    contacts = query(
        "FROM campaign_contacts WHERE y IN ('yes', 'no') ORDER BY contact_id"
    )
    contacts = contacts.dropna(subset=contacts.columns[1:17])
    encoded = [
        np.unique(values, return_inverse=True)[1] if values.dtype == object else values
        for _, values in contacts.iloc[:, 1:17].items()
    ]
    labels = (contacts.y == "yes").to_numpy(int)
    return (
        contacts.contact_id.to_numpy(),
        np.column_stack(encoded).astype(float),
        labels,
    )


def check_flower_model(result, query, degree, folder):
    flowers = query("FROM flower_samples WHERE isfinite(COLUMNS(*)) ORDER BY sample_id")
    is_train, x = (result.split == "train").to_numpy(), flowers[
        FLOWER_MEASURES
    ].to_numpy()
    assert result.sample_id.tolist() == flowers.sample_id.tolist()
    assert (~is_train).sum() == math.ceil(len(flowers) * 3 / 10)
    x, probs = linear.minmax_scale(x, x[is_train]), np.stack(result.probabilities)
    powers = [p for p in product(range(degree + 1), repeat=4) if 0 < sum(p) <= degree]
    basis = np.column_stack([np.prod(x**p, axis=1) for p in powers])
    linear.assert_softmax_optimum(basis, flowers.label.to_numpy(int), probs, is_train)
    assert (result.prediction == probs.argmax(axis=1)).all()

    # Log-odds are linear in the basis, so the row probabilities determine the mesh predictions.
    design = np.column_stack([basis, np.ones(len(x))])
    coefficients = np.linalg.lstsq(design, np.log(probs / probs[:, :1]))[0]
    regions_df = folder.spark.read.parquet((folder / f"regions/degree={degree}").path)
    mesh = to_sorted_pandas(regions_df.sample(0.001, seed=1), "sepal_length")
    points = np.tile(x[is_train].mean(axis=0), (len(mesh), 1))
    points[:, [0, 2]] = mesh[["sepal_length", "petal_length"]]
    mesh_design = np.column_stack(
        [np.prod(points**p, axis=1) for p in [*powers, (0,) * 4]]
    )
    assert (mesh.prediction == (mesh_design @ coefficients).argmax(axis=1)).all()


@pytest.mark.parametrize(
    ("job", "options", "models"),
    [
        (census.census_decision_trees, {}, 3),
        (census.census_random_forests, {}, 5),
        pytest.param(census.census_boosted_trees, {}, 4, id="full_size"),
    ],
)
def test_census_models_beat_majority_baseline(
    spark, data_dir, query, folder, job, options, models
):
    lines = query(
        f"FROM ({get_result_queries()['census_ingest']}) WHERE status = 'complete'"
    )
    lines = lines.sort_values("line_id")
    result = to_sorted_pandas(job(spark, data_dir, folder.path, **options), "line_id")
    param_cols = list(result.columns[:-5])
    report = folder.read_json("report.json")
    assert report["dropped_lines"] == len(query("FROM census_lines")) - len(lines)
    assert (
        len(report["test"]) == models
        and result.groupby("line_id").split.nunique().max() == 1
    )
    assert (result.prediction == (result.probability > 0.5)).all()
    for metrics in report["test"]:
        model_rows = result[
            (result[param_cols] == [metrics[name] for name in param_cols]).all(axis=1)
        ]
        assert model_rows.label.tolist() == (lines.income == ">60K").tolist()
        test_rows = model_rows[model_rows.split == "test"]
        assert len(test_rows) == math.ceil(len(lines) * 3 / 10)
        assert metrics["correct"] == sum(test_rows.prediction == test_rows.label)
        baseline_accuracy = test_rows.label.value_counts(normalize=True).max()
        assert len(lines) < 3000 or metrics["accuracy"] >= baseline_accuracy + 0.1


def test_census_tree_node_counts_are_consistent(spark, data_dir, folder):
    scored_df = census.census_decision_trees(spark, data_dir, folder.path, depths=[3])
    nodes = to_sorted_pandas(spark.read.parquet((folder / "nodes").path), "node")
    splits = nodes.dropna(subset="feature")
    assert nodes.row_count[0] == scored_df.where("split = 'train'").count()
    assert nodes.class_counts.map(sum).equals(nodes.row_count)
    child_counts = (
        nodes.row_count[splits[side]].to_numpy()
        for side in ("left_child", "right_child")
    )
    assert (sum(child_counts) == splits.row_count).all()
