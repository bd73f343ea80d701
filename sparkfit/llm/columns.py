"""Column expressions and projections shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty_string() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_corpus_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty_string().alias("text"))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(array(value), func)[0]


def positions(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(array())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, preserving all columns in order."""
    join_key = unique_column_name(docs, "unwanted_id")
    ids_df = excluded_df.select(col("doc_id").alias(join_key))
    return docs.join(ids_df, col("doc_id") == col(join_key), "left_anti")


def hash_sample(docs: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` documents by id hash, independent of partitioning and row order."""
    total, num_buckets = docs.count(), 1 << 53
    if total <= size:
        return docs
    bucket = pmod(xxhash64(lit("sample"), "doc_id"), lit(num_buckets))
    candidates_df = docs.select(bucket.alias("draw")).filter(
        col("draw") < min(1.0, (2 * size + 100) / total) * num_buckets
    )
    cutoff = candidates_df.orderBy("draw").limit(size + 1).agg(F.max("draw")).first()[0]
    return docs.filter(bucket < (cutoff or 0))
