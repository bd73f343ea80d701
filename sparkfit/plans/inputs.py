"""Input loaders and filters shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import all_finite
from sparkfit.functions.images import is_complete_image
from sparkfit.runtime.frames import ensure_min_partitions
from sparkfit.sources.lines import (
    INTEGER_PATTERN,
    Field,
    parse_delimited,
    parse_numeric,
)
from sparkfit.sources.tables import FEATURES, FLOWER_MEASURES, HOME_MEASURES, read_table

HIGH_INCOME = ">60K"
CENSUS_FIELDS = [
    Field("age", "int", INTEGER_PATTERN),
    Field("workclass"),
    Field("fnlwgt", "int", INTEGER_PATTERN),
    Field("education"),
    Field("education_num", "int", INTEGER_PATTERN),
    Field("marital_status"),
    Field("occupation"),
    Field("relationship"),
    Field("race"),
    Field("sex"),
    Field("capital_gain", "int", INTEGER_PATTERN),
    Field("capital_loss", "int", INTEGER_PATTERN),
    Field("hours_per_week", "int", INTEGER_PATTERN),
    Field("native_country"),
    Field("income", pattern=f"<=60K|{HIGH_INCOME}"),
]
CENSUS_COLUMNS = [field.name for field in CENSUS_FIELDS]

IS_TRAIN = "source_file = 'train'"
IS_TEST = "source_file = 'test'"
IS_CLASSIFICATION_FILE = "startswith(source_file, 'cls_')"


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feature rows with a non-null target."""
    return read_table(spark, data_dir, "feature_rows").filter("target IS NOT NULL")


def load_complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows whose features and response are all finite."""
    return read_table(spark, data_dir, "feature_rows").filter(
        all_finite([*FEATURES, "response"])
    )


def load_complete_home_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load home sales whose measurements are all finite."""
    return read_table(spark, data_dir, "home_deals").filter(all_finite(HOME_MEASURES))


def load_labelled_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled flower samples whose four measurements are all finite."""
    flowers_df = read_table(spark, data_dir, "flower_samples")
    return flowers_df.filter(f"label IS NOT NULL AND {all_finite(FLOWER_MEASURES)}")


def load_labelled_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled digit images with no missing pixels."""
    images_df = read_table(spark, data_dir, "digit_images")
    return images_df.filter(f"label IS NOT NULL AND {is_complete_image('pixels')}")


def label_answered_contacts(contacts_df: DataFrame) -> DataFrame:
    """Filter to contacts with a yes/no response and add ``label`` (1 for yes, 0 for no)."""
    return contacts_df.filter("y IN ('yes', 'no')").selectExpr(
        "*", "int(y = 'yes') AS label"
    )


def load_census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank census line into typed fields and a parse status."""
    return parse_delimited(
        ensure_min_partitions(read_table(spark, data_dir, "census_lines")),
        CENSUS_FIELDS,
    )


def point_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank point lines, expecting three tokens for classification and two otherwise."""
    lines_df = read_table(spark, data_dir, "point_lines")
    return parse_numeric(lines_df, f"IF({IS_CLASSIFICATION_FILE}, 3, 2)")
