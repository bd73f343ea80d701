"""Operator and stage edge cases: nulls, extreme texts, duplicates, name collisions, empty input."""

import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sparkfit.llm import jobs
from sparkfit.llm.packing import assemble_sequences
from sparkfit.runtime.frames import create_small_dataframe
from tests.llm.texts import Writer

# Synthetic test data.
_WRITER = Writer(seed=3)
PROSE, LEAK, NAMELESS = (_WRITER.prose() for _ in range(3))
LONG_LINE = _WRITER.sentence(60_000)
LARGEST_ID = 2**63 - 1
ROWS = [
    (-5, PROSE),
    (-5, PROSE),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_LINE),
    (5, f"x{LONG_LINE}x"),
    (6, "z" * 100_000),
    (7, LEAK),
    (LARGEST_ID, PROSE),
    (None, PROSE),
    (None, NAMELESS),
]
CONFLICTING_COLUMNS = "words line line_no digest shard count kept size gone Owner unwanted_id root a.b".split()
ALL_IDS = [doc_id for doc_id, _ in ROWS]

# Maps each job to a column expression and its expected values for ROWS.
EXPECTED = {
    jobs.language_model_scores: (
        "n_tokens",
        [61, 61, 1, 1, 1, 60_001, 60_001, 2, 61, 61, 61, 61],
    ),
    jobs.line_dedup: ("n_exact + 10 * n_edited", [0, 0, 0, 0, 0, 0, 10, 0, 0, 4, 0, 0]),
    jobs.benchmark_contamination: ("n_items", [0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0]),
    jobs.substring_dedup: ("n_removed", [0, 0, 0, 0, 0, 0, 59_998, 0, 0, 60, 0, 0]),
    jobs.jaccard_components: (
        "component_id",
        [-5, -5, 1, 2, 3, 4, 4, 6, 7, -5, None, None],
    ),
    jobs.secret_spans: ("spans", [""] * 12),
    jobs.document_licenses: ("category", ["unknown"] * 12),
    jobs.quality_verdicts: ("int(kept)", [1, 1, 0, 0, 0, 1, 1, 0, 1, 1, 1, 1]),
    jobs.quality_scores: ("int(quality > 0)", [1, 1, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1]),
}
EXPECTED_DROPPED_IDS = {
    "quality_rules": [1, 2, 3, 6],
    "line_dedup": [5, LARGEST_ID],
    "near_duplicates": [-5, 5, LARGEST_ID],
    "decontamination": [7],
}


def write_tables(spark, path, document_rows, benchmark_rows) -> str:
    extra_cols = {name: lit(None).cast("string") for name in ("lang", "source")}
    extra_cols |= {"n_chars": lit(None).cast("long")} | {
        name: lit(name) for name in CONFLICTING_COLUMNS
    }
    documents = create_small_dataframe(
        spark, document_rows, "doc_id long, text string"
    ).withColumns(extra_cols)
    documents.write.parquet(f"{path}/documents.parquet")
    benchmark = create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    )
    benchmark = benchmark.withColumn("doc_id", lit(0))
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), ROWS, [(0, LEAK), (None, None)]
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_value_for_each_row(spark, odd_dir, empty_dir, job):
    column_expr, expected = EXPECTED[job]
    result_df = job(spark, odd_dir)
    empty_df = job(spark, empty_dir)
    actual = result_df.selectExpr("doc_id", column_expr).collect()
    assert Counter(map(tuple, actual)) == Counter(zip(ALL_IDS, expected, strict=True))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES[:-1], ids=list(EXPECTED_DROPPED_IDS)
)
def test_stage_drops_expected_rows_and_preserves_columns(
    spark, odd_dir, empty_dir, name, stage
):
    docs = jobs.read_documents(spark, odd_dir)
    result_df = stage(spark, docs, odd_dir)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(ALL_IDS) - Counter(
        EXPECTED_DROPPED_IDS[name]
    )
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert (
        stage(spark, jobs.read_documents(spark, empty_dir), empty_dir).collect() == []
    )


def test_sequences_can_be_assembled_from_final_stage_output(spark, odd_dir):
    packed_df = corpus_pipeline.pack_sequences(
        spark, jobs.read_documents(spark, odd_dir), odd_dir
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sequences
    for piece in packed_df.collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert zlib.crc32(struct.pack(f"<{piece.length}i", *ids)) == piece.ids_crc32


def test_packing_assigns_every_row_to_a_sequence(spark, odd_dir, empty_dir):
    docs = jobs.read_documents(spark, odd_dir)
    pieces = corpus_pipeline.pack_sequences(spark, docs, odd_dir).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        ALL_IDS
    )
    assert [piece.length for piece in pieces if piece.doc_id in (1, 2, 3)] == [1, 1, 1]
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert jobs.packed_pieces(spark, empty_dir).collect() == []
