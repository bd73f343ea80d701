"""Predefined corpus jobs, each applying one operator to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from sparkfit.llm.decontamination import Decontaminator
from sparkfit.llm.jaccard_join import JaccardJoin
from sparkfit.llm.language_model import score_documents
from sparkfit.llm.license_scan import scan_licenses
from sparkfit.llm.line_dedup import LineDedup
from sparkfit.llm.packing import pack_documents
from sparkfit.llm.quality_classifier import fit_quality_model
from sparkfit.llm.quality_rules import ABUSE_RULE, BASE_RULES, evaluate_quality
from sparkfit.llm.secret_scan import PATTERN_KINDS, SecretScanner
from sparkfit.llm.substring_dedup import SubstringDedup
from sparkfit.llm.subwords import (
    BytePairEncoder,
    WordPieceEncoder,
    resolve_tokenizer_path,
)

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log-probability under models trained on 80% of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    encoder = BytePairEncoder(resolve_tokenizer_path(SCORING_TOKENIZER, tokenizer_dir))
    return score_documents(read_documents(spark, data_dir), held_out, encoder)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each chunk's position."""
    encoder = WordPieceEncoder(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_documents(read_documents(spark, data_dir), encoder, keep_ids=False)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines within two edits of an earlier line and report the result per document."""
    return LineDedup().report(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with an exact or fuzzy benchmark match and locate the closest match."""
    documents = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return Decontaminator().report(documents, benchmark)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return per-document removal statistics."""
    cleaned = SubstringDedup().clean(read_documents(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and near-duplicate count (75% Jaccard, 5-word shingles)."""
    return JaccardJoin().components(read_documents(spark, data_dir), count_links=True)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a pattern-match hash."""
    findings = col("findings")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return (
        SecretScanner()
        .scan(read_documents(spark, data_dir))
        .select(
            "doc_id",
            *map(count_findings, PATTERN_KINDS),
            sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(findings).alias("spans"),
            count_findings("novel"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses (comma-separated) and their permitted use."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, rule cascade result and toxicity flag."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(
        read_documents(spark, data_dir), measures=[*metric_cols, "n_insults"]
    )
    too_short, repetitive = (rule.rejects(evaluated) for rule in BASE_RULES)
    return evaluated.select(
        "doc_id",
        *metric_cols,
        (too_short | repetitive).alias("base_failed"),
        "kept",
        ABUSE_RULE.rejects(evaluated).alias("toxic"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on heuristic weak labels from the corpus."""
    documents = read_documents(spark, data_dir)
    return fit_quality_model(documents).score(documents)
