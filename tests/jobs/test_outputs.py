"""Tests for the outputs written by the ingestion and feature selection jobs."""

import pytest

from sparkfit.plans import features, ingest, serving, trees
from tests.helpers import assert_rows_equal, collect_tuples


def read_output_table(folder, name):
    return folder.spark.read.parquet((folder / name).path)


def test_csv_job_reads_downcast_columns_from_cache(spark, data_dir, folder):
    loaded_df = ingest.csv_load_cached(spark, data_dir, folder.path)
    report = folder.read_json("report.json")
    assert report["served_from_cache"]
    assert report["null_counts"]["age"] == loaded_df.filter("age IS NULL").count()
    assert all(name.endswith(".parquet") for name in loaded_df.inputFiles())
    assert dict(read_output_table(folder, "cache/*").dtypes)["age"] == "tinyint"


def test_malformed_census_lines_are_quarantined(spark, data_dir, folder):
    records_df = ingest.census_ingest(spark, data_dir, folder.path)
    quarantined_df = read_output_table(folder, "malformed")
    assert quarantined_df.columns == ["line_id", "raw_line"]
    malformed_df = records_df.filter("status = 'malformed'").select("line_id")
    assert_rows_equal(quarantined_df.select("line_id"), collect_tuples(malformed_df))
    with pytest.raises(FileExistsError, match="new or empty"):
        ingest.census_ingest(spark, data_dir, folder.path)


def test_points_are_partitioned_by_source_file(spark, data_dir, folder):
    points_df = ingest.numeric_text_ingest(spark, data_dir, folder.path)
    assert folder.has("points/source_file=cls_train")
    assert (
        read_output_table(folder, "malformed").count()
        == points_df.filter("NOT well_formed").count()
    )


def test_requests_are_split_into_vectors_and_rejections(spark, data_dir, folder):
    statuses_df = serving.validate_requests(spark, data_dir, folder.path)
    accepted_df = statuses_df.filter("status = 'ok'").select("request_id", "vectors")
    assert_rows_equal(
        read_output_table(folder, "vectors").groupBy("request_id").count(),
        collect_tuples(accepted_df),
    )
    rejected_df = statuses_df.filter("status != 'ok'").select("request_id", "status")
    assert_rows_equal(
        read_output_table(folder, "rejected").select("request_id", "status"),
        collect_tuples(rejected_df),
    )


@pytest.mark.parametrize(
    "job", [features.select_by_variance, features.select_by_correlation]
)
def test_feature_selection_preserves_id_and_label_columns(spark, data_dir, folder, job):
    selected = {
        row.feature
        for row in job(spark, data_dir, folder.path).collect()
        if row.selected
    }
    assert set(read_output_table(folder, "reduced").columns) == selected | {
        "row_id",
        "response",
        "target",
    }


def test_node_gains_are_summed_per_feature(spark, data_dir, folder):
    nodes_df = trees.tree_node_report(spark, data_dir, folder.path)
    expected_df = nodes_df.filter("feature IS NOT NULL").groupBy("feature").sum("gain")
    assert_rows_equal(
        read_output_table(folder, "feature_gains"), collect_tuples(expected_df)
    )
