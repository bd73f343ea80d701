"""Remove exact and near-duplicate lines, using only Spark SQL.

Implements a partition-based edit similarity join (Li, Deng, Wang and Feng, 2011). If a line is
split into ``max_edits + 1`` disjoint segments, ``max_edits`` edits leave at least one segment
intact and only slightly shifted. Lines are therefore indexed by segment and length, and each line
probes the index with the few substrings that could match such a segment. Candidate pairs are
verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    overlay,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from sparkfit.functions.expressions import quoted, with_pushdown_barrier
from sparkfit.llm.columns import (
    WORD,
    bind_once,
    select_corpus_columns,
    positions,
    unique_column_name,
)
from sparkfit.llm.edit_distance import (
    bounded_levenshtein,
    common_prefix_length,
    parity_sketch,
    passes_sketch_filter,
)
from sparkfit.llm.workspace import Workspace, workspace

LINE_KEY = ["doc_id", "line_no"]
# Width of a length band. Lines in a band are segmented the same way, which halves the probe count.
LENGTH_BAND = 8
MAX_REFINEMENTS = 4


@dataclass(frozen=True)
class LineDedup:
    """Find and remove duplicate lines. Lines are split on ``\\n`` and ordered by id and position.

    A line is a duplicate if it equals, or is within the edit distance threshold of, any earlier
    line in any document. The threshold is ``max_edits`` when the shorter line has at least
    ``min_fuzzy_length`` characters; below that it scales proportionally, rounded down. Blank lines
    are always kept. All other lines are deduplicated unless ``min_length`` is raised to exclude
    short ones. A bucket of more than ``crowd_size`` distinct lines sharing a segment is split
    further, which affects performance but not the result.

    Null text is treated as one empty line. Rows with the same id count as one document and are not
    duplicates of each other. Rows with a null id keep all their lines and never cause removals from
    other rows. Lines are compared without truncation, extra columns never cause name collisions,
    and empty input produces empty output.
    """

    max_edits: int = 2
    min_length: int = 1
    min_fuzzy_length: int = 32
    crowd_size: int = 2048

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, zero-based ``line_no`` and ``exact`` for each duplicate line."""
        corpus = select_corpus_columns(documents).filter("doc_id IS NOT NULL")
        with workspace(documents.sparkSession, "line-dedup") as ws:
            lines = ws.table("lines", self._fingerprints(corpus))
            earliest = F.min(struct(*LINE_KEY, "keys")).alias("first")
            grouped = lines.groupBy("digest").agg(earliest, count("*").alias("copies"))
            distinct_lines = ws.table(
                "distinct", grouped.select("digest", "copies", "first.*")
            )

            first_occurrences = distinct_lines.filter("copies > 1").select(
                "digest", struct(*LINE_KEY).alias("first")
            )
            exact_duplicates = lines.join(first_occurrences, "digest").filter(
                struct(*LINE_KEY) > col("first")
            )
            near_duplicates = self._edited(
                ws, self._contenders(ws, distinct_lines, corpus)
            )
            duplicates = exact_duplicates.select(
                *LINE_KEY, lit(True).alias("exact")
            ).union(near_duplicates.select(*LINE_KEY, lit(False)))
            return ws.result("repeated-lines", duplicates.distinct())

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, duplicate counts and the deduplicated ``text``.

        ``n_exact`` counts exact duplicates and ``n_edited`` counts near-duplicates.
        """
        duplicates = self.repeats(documents).groupBy("doc_id")
        duplicates = duplicates.agg(
            collect_list("line_no").alias("gone"), count_if("exact").alias("exact")
        )
        text, zero = col("text"), lit(0)
        return (
            select_corpus_columns(documents)
            .join(_hint_shuffle_hash(duplicates), "doc_id", "left")
            .select(
                "doc_id",
                size(split(text, "\n")).cast("long").alias("n_lines"),
                coalesce("exact", zero).alias("n_exact"),
                coalesce(array_size("gone") - col("exact"), zero).alias("n_edited"),
                _remove_lines(text, col("gone")).alias("text"),
            )
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate lines from the documents, preserving all columns.

        Documents left with no words by the removal are dropped. Documents with no duplicate lines
        are returned unchanged, even if their text is null or empty.
        """
        id_col = unique_column_name(documents, "owner")
        line_nos_col = unique_column_name(documents, "gone")
        duplicates = self.repeats(documents).groupBy(col("doc_id").alias(id_col))
        duplicates = duplicates.agg(collect_list("line_no").alias(line_nos_col))
        return (
            documents.join(
                _hint_shuffle_hash(duplicates), col("doc_id") == col(id_col), "left"
            )
            .withColumn("text", _remove_lines(col("text"), col(line_nos_col)))
            .filter(col(line_nos_col).isNull() | col("text").rlike(WORD))
            .select(*map(quoted, documents.columns))
        )

    def _fingerprints(self, corpus: DataFrame) -> DataFrame:
        """Compute each line's key, digest and probe keys, keeping text out of large shuffles."""
        line, length = col("line"), col("length")
        lines = corpus.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        lines = lines.selectExpr("*", with_pushdown_barrier({"length": "length(line)"}))
        probe_keys = transform(
            self._line_cuts(length),
            lambda span: struct(
                _key(line, span).alias("key"), span["indexed"].alias("indexed")
            ),
        )
        return lines.filter((length >= self.min_length) & line.rlike(WORD)).select(
            *LINE_KEY,
            unhex(md5(line)).alias("digest"),
            when(self._allowed_edits(length) > 0, probe_keys).alias("keys"),
        )

    def _allowed_edits(self, length: Column) -> Column:
        """Return the edit distance threshold for a pair whose shorter line has this length."""
        scaled_edits = (
            length.cast("long") * self.max_edits / max(self.min_fuzzy_length, 1)
        )
        return least(scaled_edits, lit(self.max_edits)).cast("int")

    def _line_cuts(self, length: Column) -> Column:
        """Return a full line's probe spans, using the threshold of each band's longest lines."""
        return self._cuts(
            length,
            LENGTH_BAND,
            lambda band: self._allowed_edits((band + 1) * LENGTH_BAND - 1),
        )

    def _cuts(
        self,
        length: Column,
        band_width: int,
        edits_for_band: Callable[[Column], Column],
    ) -> Column:
        """Return the substring spans used to probe each length band within ``max_edits`` of a line.

        At least one intact segment has no more edits than segments on either side of it. Segment i
        therefore shifts by at most i positions, and the last segment is anchored to the end of the
        line. Unshifted spans in the line's own band are its index segments, flagged ``indexed``.
        """
        max_edits = self.max_edits

        def build_spans(line_length: Column) -> Column:
            def get_band(num_chars: Column) -> Column:
                return (greatest(num_chars, lit(0)) / band_width).cast("int")

            def build_span(
                band: Column, edits: int, segment: int, shift: int
            ) -> Column:
                width = (band * band_width / (edits + 1)).cast("int")
                start = (
                    line_length - width if segment == edits else segment * width + shift
                )
                return struct(
                    (band * (max_edits + 1) + segment).alias("slot"),
                    greatest(start, lit(0)).alias("start"),
                    width.alias("width"),
                    (lit(shift == 0) & (band == get_band(line_length))).alias(
                        "indexed"
                    ),
                    lit(edits).alias("edits"),
                )

            def build_band_spans(band: Column) -> Column:
                spans = F.slice(array(build_span(band, 0, 0, 0)), 1, 0)
                for edits in range(1, max_edits + 1):
                    segment_shifts = [
                        (i, shift) for i in range(edits) for shift in range(-i, i + 1)
                    ]
                    segments = array(
                        *(
                            build_span(band, edits, *pair)
                            for pair in [*segment_shifts, (edits, 0)]
                        )
                    )
                    applies = edits_for_band(band) == edits
                    if edits < max_edits:
                        applies &= band.between(
                            get_band(line_length - edits), get_band(line_length + edits)
                        )
                    spans = when(applies, segments).otherwise(spans)
                return spans

            bands = sequence(
                get_band(line_length - max_edits), get_band(line_length + max_edits)
            )
            return flatten(transform(bands, build_band_spans))

        return bind_once(length, build_spans)

    def _contenders(
        self, ws: Workspace, distinct_lines: DataFrame, corpus: DataFrame
    ) -> DataFrame:
        """Return the probes in candidate buckets, joined back to their line text."""
        probes = distinct_lines.select(*LINE_KEY, inline("keys"))
        candidates = probes.join(
            _hint_shuffle_hash(ws.table("buckets", _find_candidate_buckets(probes))),
            "key",
            "left_semi",
        )
        keys_by_line = candidates.groupBy(*LINE_KEY).agg(
            collect_set("key").alias("keys")
        )
        candidate_lines = collect_list(struct("line_no", "keys")).alias("wanted")
        candidates_by_doc = ws.table(
            "wanted", keys_by_line.groupBy("doc_id").agg(candidate_lines)
        )

        def attach_line_text(lines: Column) -> Column:
            return transform(
                "wanted", lambda x: x.withField("line", get(lines, x["line_no"]))
            )

        line, span = col("line"), col("cut")
        matching_spans = F.filter(
            self._line_cuts(F.length(line)),
            lambda x: array_contains("keys", _key(line, x)),
        )
        return (
            corpus.join(_hint_shuffle_hash(candidates_by_doc), "doc_id")
            .select("doc_id", inline(bind_once(split("text", "\n"), attach_line_text)))
            .withColumns({"length": F.length(line), "sketch": parity_sketch(line)})
            .withColumn("cut", explode(matching_spans))
            .withColumns({"key": _key(line, span), "indexed": span["indexed"]})
            .drop("keys")
        )

    def _edited(self, ws: Workspace, probes: DataFrame) -> DataFrame:
        """Return the keys of lines that are near-duplicates of an earlier, non-identical line."""
        probes = ws.table("probes", probes).withColumn("rest", col("line"))
        matches = []
        for _ in range(MAX_REFINEMENTS):
            hot_keys = ws.table(
                "crowds",
                _find_candidate_buckets(probes).filter(col("size") > self.crowd_size),
            )
            if hot_keys.isEmpty():
                break
            matches.append(self._verified(probes.join(hot_keys, "key", "left_anti")))
            skewed_probes = probes.join(hot_keys, "key", "left_semi")
            probes = ws.table("probes", self._refined(ws, skewed_probes))
        return reduce(DataFrame.union, [*matches, self._verified(probes)])

    def _refined(self, ws: Workspace, skewed_probes: DataFrame) -> DataFrame:
        """Split oversized buckets by re-keying their lines on the text they do not share.

        Removing the intact segment and the bucket's common prefix and suffix does not increase the
        edit distance between lines.
        """
        remainder, span = col("rest"), col("cut")
        probes = skewed_probes.withColumn(
            "rest", overlay(remainder, lit(""), span["start"] + 1, span["width"])
        )
        for _ in ("start", "end"):
            bounds = probes.groupBy("key").agg(
                F.min(remainder).alias("low"), F.max(remainder).alias("high")
            )
            prefix_lengths = bounds.select(
                "key", common_prefix_length(col("low"), col("high")).alias("shared")
            )
            reversed_remainder = reverse(substr(remainder, col("shared") + 1))
            probes = probes.join(ws.table("shared", prefix_lengths), "key")
            probes = probes.withColumn("rest", reversed_remainder).drop("shared")
        spans = self._cuts(F.length(remainder), 1, lambda _: span["edits"])
        return probes.withColumn("cut", explode(spans)).withColumns(
            {
                "key": xxhash64("key", _key(remainder, span)),
                "indexed": col("indexed") & span["indexed"],
            }
        )

    def _verified(self, probes: DataFrame) -> DataFrame:
        """Return the keys of lines with a verified earlier match in the same bucket.

        Candidate pairs are never materialized. The semi-join stops at each line's first match, and
        Spark splits the join's skewed partitions.
        """
        columns = ["key", *LINE_KEY, "length", "sketch", "line"]
        index = probes.filter("indexed").select(
            *(col(c).alias(f"other_{c}") for c in columns)
        )
        other_line_key = struct(
            *(col(f"other_{name}").alias(name) for name in LINE_KEY)
        )
        max_edits = self.max_edits
        allowed_edits = self._allowed_edits(least("length", "other_length"))
        join_condition = (
            (col("key") == col("other_key"))
            & (F.abs(col("length") - col("other_length")) <= max_edits)
            & passes_sketch_filter(col("sketch"), col("other_sketch"), max_edits)
            & (other_line_key < struct(*LINE_KEY))
            & (
                bounded_levenshtein(col("line"), col("other_line"), max_edits)
                <= allowed_edits
            )
        )
        return probes.join(index, join_condition, "left_semi").select(*LINE_KEY)


def _hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the much smaller side to avoid sorting the larger side."""
    return build_side.hint("shuffle_hash")


def _key(line: Column, span: Column) -> Column:
    return xxhash64(span["slot"], substr(line, span["start"] + 1, span["width"]))


def _find_candidate_buckets(probes: DataFrame) -> DataFrame:
    """Return keys where a probe matches another line's segment, with indexed segment counts."""
    bucket_counts = probes.groupBy("key").agg(
        count_if("indexed").alias("size"), count("*").alias("probes")
    )
    return bucket_counts.filter("size > 0 AND probes > 1").select("key", "size")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(positions(size(lines)), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return when(line_nos.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
