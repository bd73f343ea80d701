"""Splitting, batching and augmenting training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import array_from_columns
from sparkfit.functions.images import is_complete_image
from sparkfit.operators import splits
from sparkfit.operators.augmentation import augment, gaussian_noise
from sparkfit.operators.batches import sample_batches, assign_epoch_batches
from sparkfit.operators.features import RobustCleaner
from sparkfit.plans.inputs import IS_TRAIN, load_labelled_digits, load_labelled_features
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.runtime.frames import (
    checkpoint_reliably,
    create_small_dataframe,
    ensure_min_partitions,
)
from sparkfit.sources.tables import FEATURES, read_table

NOISY_FEATURES = ("feature_0", "feature_1", "feature_5", "feature_13")


def prepare_training_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: Sequence[float] = (0.8, 0.1, 0.1),
    seed: int = 42,
) -> DataFrame:
    """Create stratified splits of the feature table, then impute and clip using training statistics.

    Writes the splits as float32 vectors under ``splits``, and the fitted stages under ``cleaning``.
    """
    output = resolve_output_folder(spark, output_dir, "prepare_training_splits")
    df = load_labelled_features(spark, data_dir)
    split = splits.three_way_split(df, "row_id", "target", ratios, seed)
    cleaning_model = RobustCleaner(FEATURES).fit(split.part("train"))
    cleaning_model.save((output / "cleaning").path)
    prepared_df = cleaning_model.transform(split.rows).selectExpr(
        "row_id", "split", "target", f"{array_from_columns(FEATURES)} AS features"
    )
    float32_df = prepared_df.withColumn(
        "features", prepared_df.features.cast("array<float>")
    )
    output.write_table("splits", float32_df, by=["split"])
    output.report(**split.sizes)
    return prepared_df


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    ratios: Sequence[float] = (0.8, 0.1, 0.1),
    seed: int = 42,
) -> DataFrame:
    """Split the labelled flowers into train, val and test sets, preserving class proportions."""
    flowers = read_table(spark, data_dir, "flower_samples").filter("label IS NOT NULL")
    labels = flowers.select("sample_id", "label")
    return splits.three_way_split(labels, "sample_id", "label", ratios, seed).rows


def holdout_split(
    spark: SparkSession, data_dir: str, test_size: int | float = 0.3, seed: int = 42
) -> DataFrame:
    """Randomly hold out an exact number or fraction of all campaign contacts."""
    contacts = read_table(spark, data_dir, "campaign_contacts").select("contact_id")
    return splits.holdout_split(contacts, "contact_id", test_size, seed).rows


def ordered_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Assign the first labelled feature rows by id to train, and the rest to test."""
    ids = load_labelled_features(spark, data_dir).select("row_id")
    return splits.ordered_split(ids, "row_id", train_share).rows


def kfold_assign(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Assign house sales in the training set to contiguous cross-validation folds."""
    sales = read_table(spark, data_dir, "home_deals").filter(IS_TRAIN).select("deal_no")
    return splits.with_folds(sales, "deal_no", folds)


def minibatch_sample(
    spark: SparkSession, data_dir: str, steps: int = 1000, batch_size: int = 100
) -> DataFrame:
    """Sample independent mini-batches of labelled feature rows, each without replacement."""
    candidates = load_labelled_features(spark, data_dir).select("row_id", "target")
    row_count = candidates.count()
    if row_count == 0:
        return create_small_dataframe(
            spark, [], "step int, slot int, row_id bigint, target bigint"
        )
    sampled_df = sample_batches(
        candidates, "row_id", [min(batch_size, row_count)], steps, row_count=row_count
    )
    slot_expr = "row_number() OVER (PARTITION BY step ORDER BY row_id) - 1 AS slot"
    return sampled_df.selectExpr("step", slot_expr, "row_id", "target")


def epoch_batches(
    spark: SparkSession, data_dir: str, epochs: int = 10, batch_size: int = 100
) -> DataFrame:
    """Batch digit images per epoch, reshuffling the training set and ordering the test set by id."""
    images = checkpoint_reliably(
        load_labelled_digits(spark, data_dir).select("image_id", "source_file")
    )
    return assign_epoch_batches(
        images, "image_id", epochs, batch_size, ["source_file"], IS_TRAIN
    )


def noise_augmentation(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = NOISY_FEATURES,
    level: float = 0.01,
) -> DataFrame:
    """Filter to labelled feature rows and add Gaussian noise to the given columns."""
    output_columns = [
        "row_id",
        "feature_0",
        "feature_1",
        "feature_2",
        "feature_5",
        "feature_13",
        "target",
    ]
    transforms = [
        lambda df: df.filter("target IS NOT NULL"),
        gaussian_noise(columns, "row_id", level),
        lambda df: df.selectExpr(*output_columns),
    ]
    return augment(read_table(spark, data_dir, "feature_rows"), transforms)


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data leakage by finding digit images present in both the training and test sets."""
    images = ensure_min_partitions(
        read_table(spark, data_dir, "digit_images").filter(is_complete_image("pixels"))
    )
    return splits.find_split_overlap(
        images, ["pixels"], "image_id", "label", "source_file"
    )
