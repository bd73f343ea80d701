"""The text operators' memory usage outside the JVM heap does not grow with partition size."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from sparkfit.llm import decontamination, packing
from sparkfit.llm.jobs import PACKING_TOKENIZER
from sparkfit.llm.subwords import WordPieceEncoder, resolve_tokenizer_path
from sparkfit.llm.words import CHUNK_BYTES, chunks


@pytest.fixture
def wide_partition(spark):
    # Synthetic data: 8 MB of a single long word, repeated.
    text_expr = "repeat(concat(repeat('a', 39), ' '), 500) AS text"
    return spark.range(400, numPartitions=1).selectExpr("id AS doc_id", text_expr)


def enforce_batch_size_limit(monkeypatch, module):
    def check_batch_size(batch):
        if batch.nbytes > CHUNK_BYTES:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        module, "chunks", lambda batches: chunks(map(check_batch_size, batches))
    )


def test_packing_limits_batch_size_and_restores_config(
    spark, wide_partition, monkeypatch
):
    enforce_batch_size_limit(monkeypatch, packing)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    packed_df = packing.pack_documents(
        wide_partition, WordPieceEncoder(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    assert packed_df.filter("piece = 0 AND size(ids) = length").count() == 400
    assert spark.conf.get(config_key) == original_value


def test_decontamination_limits_batch_size(table, wide_partition, monkeypatch):
    enforce_batch_size_limit(monkeypatch, decontamination)
    benchmark = table("item_id long, text string", [(1, "which of these is a prime")])
    assert (
        decontamination.Decontaminator().apply(wide_partition, benchmark).count() == 400
    )


def test_releases_unused_memory_after_last_chunk(monkeypatch):
    batch = pa.record_batch({"text": ["one", "two"]})
    pool = Mock()
    for name in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(pa, name, lambda: pool)
    assert list(chunks([batch, batch])) == [batch, batch]
    assert pool.release_unused.call_count == 2
