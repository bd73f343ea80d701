"""Pipeline from raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null text is treated as empty and dropped in the first stage. Duplicate rows are reduced to
one by the end of the third. Rows with a null id are never compared with other rows or benchmark
items. Other columns pass through regardless of name or value, and empty input gives empty output.

This file is part of ``sparkfit.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sparkfit.llm.decontamination import Decontaminator
from sparkfit.llm.jaccard_join import JaccardJoin
from sparkfit.llm.jobs import PACKING_TOKENIZER, read_benchmark, read_documents
from sparkfit.llm.line_dedup import LineDedup
from sparkfit.llm.packing import pack_documents
from sparkfit.llm.quality_rules import filter_by_quality
from sparkfit.llm.subwords import WordPieceEncoder, resolve_tokenizer_path
from sparkfit.llm.workspace import workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left empty, and recompute ``n_chars``."""
    deduped_df = LineDedup().apply(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return JaccardJoin().apply(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return Decontaminator().apply(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence."""
    return pack_documents(
        docs, WordPieceEncoder(resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as ws:
        for name, stage in filter_stages:
            docs = ws.table(name, stage(spark, docs, sf_dir))
        return ws.result(last_name, last_stage(spark, docs, sf_dir))
