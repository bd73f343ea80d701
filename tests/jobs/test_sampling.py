"""Test the sizes and distributions of splits, batches, noise and synthetic data."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sparkfit.plans import features, ingest, sampling
from sparkfit.sources.tables import FEATURES
from tests.helpers import to_sorted_pandas

LABELLED_ROWS_QUERY = "FROM feature_rows WHERE target IS NOT NULL ORDER BY row_id"


def test_splits_are_stratified_and_cleaned_with_train_statistics(
    spark, data_dir, query, folder
):
    result = to_sorted_pandas(
        sampling.prepare_training_splits(spark, data_dir, folder.path), "row_id"
    )
    raw = query(LABELLED_ROWS_QUERY)
    is_null = query(f"SELECT COLUMNS('feature_') IS NULL {LABELLED_ROWS_QUERY}")
    assert result.row_id.tolist() == raw.row_id.tolist()
    test_size = math.ceil(len(raw) / 10)
    val_size = math.ceil((len(raw) - test_size) / 9)
    sizes = {
        "train": len(raw) - test_size - val_size,
        "val": val_size,
        "test": test_size,
    }
    assert (
        result.split.value_counts().to_dict()
        == sizes
        == folder.read_json("report.json")
    )
    for split, pool in (("test", result), ("val", result[result.split != "test"])):
        assert (
            abs(
                pool.target[pool.split == split].sum()
                - pool.target.mean() * sizes[split]
            )
            <= 1
        )

    for column, cleaned in zip(FEATURES, np.stack(result.features).T):
        values = raw[column].to_numpy()
        is_train = result.split == "train"
        fill_value = np.median(values[is_train & np.isfinite(values)])
        values = np.where(is_null[column], fill_value, values)
        sorted_values = np.sort(values[is_train & np.isfinite(values)])
        q1, q3 = (
            sorted_values[int((len(sorted_values) - 1) * q + 0.5)] for q in (0.25, 0.75)
        )
        expected = np.clip(values, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        np.testing.assert_allclose(cleaned, expected, rtol=1e-12)

    splits_df = spark.read.parquet((folder / "splits").path)
    assert dict(splits_df.dtypes)[
        "features"
    ] == "array<float>" and splits_df.count() == len(raw)
    imputer, clipper = PipelineModel.load((folder / "cleaning").path).stages
    assert list(imputer.fills) == list(clipper.bounds) == FEATURES


def test_stratified_split_preserves_class_proportions(spark, data_dir, query):
    result = to_sorted_pandas(sampling.stratified_split(spark, data_dir), "sample_id")
    flowers = query("FROM flower_samples WHERE label IS NOT NULL ORDER BY sample_id")
    assert result.sample_id.tolist() == flowers.sample_id.tolist()
    for split, pool, divisor in (
        ("test", result, 10),
        ("val", result[result.split != "test"], 9),
    ):
        expected_counts = pool.label.value_counts(normalize=True) * math.ceil(
            len(pool) / divisor
        )
        deviation = pool.label[pool.split == split].value_counts() - expected_counts
        assert deviation.abs().max() < 1 and deviation.sum() == pytest.approx(
            0, abs=1e-6
        )


def test_holdout_has_exact_size_and_is_uniform_over_ids(spark, data_dir, query):
    is_test = (
        to_sorted_pandas(sampling.holdout_split(spark, data_dir), "contact_id").split
        == "test"
    )
    assert len(is_test) == len(query("SELECT contact_id FROM campaign_contacts"))
    assert is_test.sum() == math.ceil(len(is_test) * 3 / 10)
    assert is_test[: len(is_test) // 2].mean() == pytest.approx(
        0.3, abs=2.5 / math.sqrt(len(is_test))
    )


def test_minibatches_are_distinct_sorted_and_uniformly_sampled(spark, data_dir, query):
    sampled = to_sorted_pandas(
        sampling.minibatch_sample(spark, data_dir), "step", "slot"
    )
    rows = query(LABELLED_ROWS_QUERY)
    ids = sampled.row_id.to_numpy().reshape(1000, 100)
    assert (np.diff(ids, axis=1) > 0).all() and len(np.unique(ids, axis=0)) == 1000
    assert (
        sampled.target.tolist()
        == rows.set_index("row_id").target[sampled.row_id].tolist()
    )
    for decile in np.array_split(rows.row_id.to_numpy(), 10):
        assert np.isin(ids, decile).mean() == pytest.approx(
            len(decile) / len(rows), abs=0.01
        )
    mean_overlap = np.mean([len(np.intersect1d(a, b)) for a, b in zip(ids, ids[1:])])
    assert mean_overlap == pytest.approx(100 * 100 / len(rows), rel=0.25)


def test_each_epoch_includes_every_image_once(spark, data_dir, query):
    batches = to_sorted_pandas(
        sampling.epoch_batches(spark, data_dir), "batch_no", "slot"
    )
    valid_images = query(
        "SELECT image_id, source_file FROM digit_images WHERE label IS NOT NULL "
        "AND len(pixels) = 784 AND list_count(pixels) = 784 ORDER BY image_id"
    )
    orderings = set()
    for (_, file), rows in batches.groupby(["epoch", "source_file"]):
        ids = valid_images.image_id[valid_images.source_file == file].tolist()
        assert (rows.batch_no * 100 + rows.slot).tolist() == list(range(len(ids)))
        assert sorted(rows.image_id) == ids
        assert (rows.image_id.tolist() == ids) == (file == "test")
        orderings.add(tuple(rows.image_id))
    assert len(orderings) == 11


def test_noise_is_zero_mean_scaled_and_uncorrelated(spark, data_dir, query):
    noisy = to_sorted_pandas(sampling.noise_augmentation(spark, data_dir), "row_id")
    raw = query(LABELLED_ROWS_QUERY)
    noisy_cols = ["feature_0", "feature_1", "feature_5"]
    noise = (noisy[noisy_cols] - raw[noisy_cols]) / (0.01 * raw[noisy_cols].std())
    tolerance = 5 / np.sqrt(noise.count())
    assert (noise.mean().abs() < tolerance).all() and (
        (noise.std() - 1).abs() < tolerance
    ).all()
    assert ((noise.corr() - np.eye(3)).abs() < tolerance).all(axis=None)
    assert noisy[noisy_cols].isna().equals(raw[noisy_cols].isna())
    unchanged_cols = ["feature_2", "feature_13"]
    np.testing.assert_array_equal(noisy[unchanged_cols], raw[unchanged_cols])


def test_synthetic_samples_follow_noisy_decision_boundary(spark, data_dir, query):
    samples = to_sorted_pandas(
        ingest.synthetic_classification(spark, data_dir), "sample_no"
    )
    x = np.stack(samples.features)
    std_err = len(samples) ** -0.5
    assert samples.sample_no.tolist() == list(
        range(len(query("SELECT row_id FROM feature_rows")))
    )
    assert (
        np.abs(x.mean(axis=0)).max() < 5 * std_err
        and np.abs(x.var(axis=0) - 1).max() < 8 * std_err
    )
    assert np.abs(np.corrcoef(x.T) - np.eye(20)).max() < 5 * std_err
    is_flipped = samples.target != (x[:, 0] + 0.5 * x[:, 1] > 0)
    assert is_flipped.mean() == pytest.approx(0.0284, abs=std_err)


def test_approximate_quantiles_are_within_rank_error(spark, data_dir, query):
    raw = query(LABELLED_ROWS_QUERY)
    estimates = to_sorted_pandas(
        features.approx_cleaning_statistics(spark, data_dir), "feature"
    )
    assert estimates.feature.tolist() == sorted(FEATURES)
    for row in estimates.itertuples():
        values = np.sort(raw[row.feature][np.isfinite(raw[row.feature])])
        assert row.finite_rows == len(values)
        for percentile in (1, 25, 50, 75, 99):
            ranks = np.flatnonzero(values == getattr(row, f"p{percentile:02d}"))
            expected_rank = (len(values) - 1) * percentile / 100
            assert np.abs(ranks - expected_rank).min() <= len(values) / 1000 + 1
        iqr_margin = 1.5 * (row.p75 - row.p25)
        assert (row.iqr_lower, row.iqr_upper) == (
            row.p25 - iqr_margin,
            row.p75 + iqr_margin,
        )
