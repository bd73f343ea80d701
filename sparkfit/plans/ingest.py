"""Data ingestion, parsing and validation jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import is_finite, text
from sparkfit.functions.scores import is_positive
from sparkfit.operators.statistics import summarise_fields
from sparkfit.operators.validation import PROFILE_SCHEMA, check_rules, profile_columns
from sparkfit.plans.inputs import (
    CENSUS_FIELDS,
    IS_CLASSIFICATION_FILE,
    load_census_records,
    point_records,
)
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.runtime.frames import create_small_dataframe
from sparkfit.runtime.patterns import run_concurrently
from sparkfit.sources.csv_files import CsvLoader, write_csv
from sparkfit.sources.lines import read_delimited, read_numeric, write_lines
from sparkfit.sources.synthetic import generate_linear_boundary_samples
from sparkfit.sources.tables import read_table

LOADED_COLUMNS = (
    "contact_id",
    "age",
    "job",
    "balance",
    "duration",
    "pdays",
    "previous",
    "opened_on",
    "remark",
)

POINT_FILES = {
    "cls_train": ("x0", "x1", "y"),
    "cls_test": ("x0", "x1", "y"),
    "reg_train": ("x", "y"),
    "reg_test": ("x", "y"),
}

HOME_RULES = {
    "price_positive": f"unit_price > 0 AND {is_finite('unit_price')}",
    "age_not_negative": f"house_age >= 0 AND {is_finite('house_age')}",
    "distance_not_negative": f"station_distance >= 0 AND {is_finite('station_distance')}",
    "position_on_earth": "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180",
    "known_file": "source_file IN ('train', 'test')",
}


def csv_load_cached(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export campaign contacts to CSV, load them with schema inference, and reload from cache.

    Integers are downcast in the cache; the result is cast back to the source column types.
    """
    out = resolve_output_folder(spark, output_dir, "csv_load_cached")
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    write_csv(contacts_df, (out / "export").path)
    cache_dir = (out / "cache").path
    loader = CsvLoader(
        (out / "export").path, "y", LOADED_COLUMNS, cache_dir, verbatim=True
    )
    loader.load(spark)
    reloaded = loader.load(spark)
    out.report(null_counts=reloaded.null_counts, served_from_cache=reloaded.from_cache)
    dtypes = dict(contacts_df.dtypes)
    return reloaded.rows.selectExpr(
        *(f"CAST({c} AS {dtypes[c]}) AS {c}" for c in reloaded.rows.columns)
    )


def census_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse padded census lines into a typed table and write malformed lines separately."""
    out = resolve_output_folder(spark, output_dir, "census_ingest")
    records_df = load_census_records(spark, data_dir)
    malformed_df = records_df.filter("status = 'malformed'")
    out.write_table("malformed", malformed_df.select("line_id", "raw_line"))
    return out.write_table("records", records_df.drop("raw_line"))


def numeric_text_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse numeric text lines into features, a target and, for classification, a 0/1 label."""
    out = resolve_output_folder(spark, output_dir, "numeric_text_ingest")
    records_df = point_records(spark, data_dir)
    malformed_df = records_df.filter("NOT well_formed")
    out.write_table(
        "malformed", malformed_df.select("line_id", "source_file", "raw_line")
    )
    label_expr = f"IF({IS_CLASSIFICATION_FILE}, {is_positive('y')}, NULL) AS label"
    points_df = records_df.drop("raw_line").selectExpr("*", label_expr)
    return out.write_table("points", points_df, by=["source_file"])


def text_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the census and point data to text files, reload them, and summarise every field.

    Each file's parsed rows are written to ``tables`` and its malformed lines to ``rejected``.
    """
    out = resolve_output_folder(spark, output_dir, "text_files_load")

    def export_and_summarise(name: str) -> DataFrame:
        path = (out / "files" / name).path
        if name in POINT_FILES:
            points_df = read_table(spark, data_dir, "point_lines")
            write_lines(points_df.filter(f"source_file = {text(name)}"), path)
            parsed = read_numeric(spark, path, POINT_FILES[name])
        else:
            write_lines(read_table(spark, data_dir, "census_lines"), path)
            parsed = read_delimited(spark, path, CENSUS_FIELDS, missing="?")
        rejected_df = out.write_table(f"rejected/source_file={name}", parsed.rejected)
        return summarise_fields(
            out.write_table(f"tables/{name}", parsed.rows)
        ).selectExpr(
            f"{text(name)} AS source_file",
            "field",
            "row_count AS loaded_rows",
            f"{rejected_df.count()}L AS rejected_lines",
            "* EXCEPT (field, row_count)",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, export_and_summarise, ["census", *POINT_FILES]),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the campaign contact columns for null counts and narrowest integer types."""
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    return create_small_dataframe(spark, profile_columns(contacts_df), PROFILE_SCHEMA)


def custom_validation_rules(
    spark: SparkSession, data_dir: str, rules: dict[str, str] | None = None
) -> DataFrame:
    """Validate home sales against named SQL predicates, defaulting to ``HOME_RULES``."""
    return check_rules(
        read_table(spark, data_dir, "home_deals"), rules or HOME_RULES, "deal_no"
    )


def synthetic_classification(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate a reproducible binary classification dataset with the feature table's row count."""
    row_count = read_table(spark, data_dir, "feature_rows").count()
    return generate_linear_boundary_samples(spark, row_count, seed=seed)
