"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would have saturated signatures near its root. Spark therefore
first partitions the sets into small candidate groups that cover every similar pair, and each group
traverses the trees of its left and right sides:

1. Identical texts are deduplicated, with the smallest document id as their representative.
2. Shingles are ordered by ascending document frequency. Two similar sets must share one of their
   rarest shingles (prefix filtering), so a text that shares no prefix shingle is pruned.
3. Each remaining text is assigned to the cell keyed by its most frequent prefix shingle, and
   replicated to every cell with which it shares a prefix shingle. Each pair of cells is compared
   in blocks of bounded size.
4. A cell with several blocks is first compared only against its own first block. Large components
   found this way skip further internal comparisons, so many near-duplicates take linear time.

A candidate group returns one row per linked document, never one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    sha2,
    struct,
    unhex,
)

from sparkfit.functions.expressions import quoted
from sparkfit.llm.columns import (
    select_corpus_columns,
    unique_column_name,
    exclude_doc_ids,
)
from sparkfit.llm.components import find_connected_components, find_local_roots
from sparkfit.llm.exchange import (
    KeyCounts,
    truncate_keys,
    pack,
    estimate_num_shards,
    assign_shard,
    unpack_arrays,
    with_corpus_counts,
)
from sparkfit.llm.signature_tree import find_similar_pairs, build_token_bitmaps
from sparkfit.llm.words import (
    counts_to_offsets,
    enumerate_runs,
    find_run_offsets,
    split_words,
)
from sparkfit.llm.workspace import Workspace, workspace

# A set's weight is its shared shingle count plus this overhead, which bounds the sets per block.
SET_WEIGHT_OVERHEAD = 512
_PROFILE_SCHEMA = (
    "digest binary, doc_id long, copies long, n_shingles long, weight long, "
    "shared binary, prefix array<long>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A set holds the distinct n-grams of ``shingle_words`` words, ASCII-lowercased and compared by
    64-bit hash. A shorter text forms a single shingle. A text without words is never linked, even
    to an identical text. ``block_weight`` bounds task memory and does not affect the result.

    Rows with the same id are treated as one document, and each receives its result. Rows with a
    null id are never linked. Texts are never truncated, extra columns never cause name collisions,
    and empty input produces empty output.
    """

    shingle_words: int = 5
    percent: int = 75
    block_weight: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the similarity is a percentage above 0, not {self.percent}"
            )

    def components(self, documents: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

        ``count_links`` adds ``n_links``, a document's number of direct matches. This compares every
        pair in a near-duplicate cluster, so the cost is quadratic in the cluster size.
        Rows with a null id get a null ``component_id``.
        """
        texts = select_corpus_columns(documents).withColumn(
            "digest", unhex(sha2("text", 256))
        )
        with workspace(
            documents.sparkSession, "jaccard-join", small_batches=True
        ) as ws:
            digests = ws.table("names", texts.select("doc_id", "digest"))
            profiles = ws.table("profiles", self._profiles(texts, digests))
            links = self._links(
                ws, profiles.filter("doc_id IS NOT NULL"), not count_links
            )
            labeled = profiles.join(
                find_connected_components(ws, links), "doc_id", "left"
            )
            unlinkable = "doc_id IS NULL OR n_shingles = 0"
            exprs = [
                f"if({unlinkable}, doc_id, coalesce(root, first_id)) AS component_id"
            ]
            if count_links:
                degrees = links.groupBy("doc_id").agg(
                    F.sum("partners").alias("partners")
                )
                labeled = labeled.join(degrees, "doc_id", "left")
                exprs.append(
                    f"if({unlinkable}, 0, coalesce(partners, 0) + copies - 1) AS n_links"
                )
            joined = digests.join(
                labeled.withColumnRenamed("doc_id", "first_id"), "digest"
            )
            return ws.result(
                "components", joined.selectExpr("doc_id", "n_shingles", *exprs)
            )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the smallest id in each component with all its columns.

        Rows with the same id and text are reduced to one.
        """
        representatives = exclude_doc_ids(
            documents, self.components(documents).filter("doc_id > component_id")
        )
        digest_col = unique_column_name(documents, "nameless")
        deduped = representatives.filter("doc_id IS NOT NULL").dropDuplicates(
            ["doc_id"]
        )
        null_id_rows = documents.filter("doc_id IS NULL").withColumn(
            digest_col, sha2("text", 256)
        )
        return deduped.union(
            null_id_rows.dropDuplicates([digest_col]).select(
                *map(quoted, documents.columns)
            )
        )

    def _profiles(self, texts: DataFrame, digests: DataFrame) -> DataFrame:
        """Compute each distinct text's set size, plus shared shingles and prefix for candidates."""
        num_shards = estimate_num_shards(texts)
        shingle_words = self.shingle_words
        percent = self.percent
        # A marker row with null text tells a shard which document represents all exact duplicates.
        markers = digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count_distinct("doc_id").alias("copies")
        )
        sharded = texts.unionByName(markers, allowMissingColumns=True)
        sharded = sharded.select("*", assign_shard(num_shards, "digest"))

        def extract_shingles(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
            marker_rows = rows.filter(pc.is_null(rows["text"]))
            text_rows = rows.filter(pc.is_valid(rows["text"]))
            text = text_rows["text"].take(
                pc.index_in(marker_rows["digest"], text_rows["digest"])
            )
            return marker_rows, *_build_shingle_sets(
                text.combine_chunks(), shingle_words
            )

        def count_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            keys = np.sort(truncate_keys(extract_shingles(rows)[1], num_shards))
            offsets = find_run_offsets(keys)
            return keys[offsets[:-1]], np.diff(offsets)

        def build_profiles(rows: pa.Table, corpus_counts: KeyCounts) -> pa.Table:
            marker_rows, shingles, text_indices = extract_shingles(rows)
            # Collisions only overcount, and equally for all texts, so prefix filtering stays exact.
            doc_freqs = corpus_counts.of(truncate_keys(shingles, num_shards))
            base_columns = {
                name: marker_rows[name] for name in ("digest", "doc_id", "copies")
            }
            return pa.table(
                base_columns
                | _build_prefix_columns(
                    marker_rows.num_rows, shingles, text_indices, doc_freqs, percent
                )
            )

        return with_corpus_counts(
            sharded,
            num_shards,
            count_shingles,
            build_profiles,
            _PROFILE_SCHEMA,
            at_least=2,
        )

    def _links(
        self, ws: Workspace, profiles: DataFrame, skip_connected: bool
    ) -> DataFrame:
        """Return ``doc_id``, local ``root`` and match count (``partners``) per candidate group."""
        postings = profiles.select(
            "doc_id", "weight", explode("prefix").alias("shingle")
        )
        prefix_counts = ws.table(
            "popularity", postings.groupBy("shingle").count().filter("count > 1")
        )
        postings = ws.table("entries", postings.join(prefix_counts, "shingle"))
        cell_key = F.max(struct("count", "shingle"))["shingle"].alias("cell")
        doc_cells = postings.groupBy("doc_id").agg(
            cell_key, F.max("weight").alias("weight")
        )
        doc_cells = ws.table("homes", doc_cells.withColumn("connected", lit(False)))

        initial_links = None
        cell_weights = doc_cells.groupBy("cell").agg(F.sum("weight").alias("load"))
        skewed_cells = ws.table(
            "crowded", cell_weights.filter(col("load") > self.block_weight)
        )
        if skip_connected and not skewed_cells.isEmpty():
            probes = doc_cells.join(skewed_cells, "cell", "left_semi").withColumn(
                "host", col("cell")
            )
            initial_links = self._meet(ws, profiles, probes, first_block_only=True)
            doc_cells = self._rehouse(
                ws, doc_cells, find_connected_components(ws, initial_links)
            )

        cell_postings = postings.select("doc_id", "shingle").join(doc_cells, "doc_id")
        target_cells = cell_postings.select(
            "shingle", col("cell").alias("host")
        ).distinct()
        probes = cell_postings.join(target_cells, "shingle").filter(
            "cell != host OR NOT connected"
        )
        links = self._meet(ws, profiles, probes.drop("shingle").distinct())
        return links if initial_links is None else links.union(initial_links)

    def _rehouse(
        self, ws: Workspace, doc_cells: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Reassign each large connected component to a dedicated cell."""
        labeled = doc_cells.join(components, "doc_id", "left")
        labeled = labeled.withColumn("root", coalesce("root", "doc_id"))
        is_large = (2 * F.sum("weight") > self.block_weight).alias("large")
        component_flags = ws.table("groups", labeled.groupBy("root").agg(is_large))
        reassigned = labeled.join(component_flags, "root").selectExpr(
            "doc_id",
            "if(large, xxhash64(root), cell) AS cell",
            "weight",
            "large AS connected",
        )
        return ws.table("homes", reassigned)

    def _meet(
        self,
        ws: Workspace,
        profiles: DataFrame,
        probes: DataFrame,
        first_block_only: bool = False,
    ) -> DataFrame:
        """Compare documents of each (``cell``, ``host``) pair with its reverse, block by block."""
        probes = ws.table("visits", probes.select("doc_id", "weight", "cell", "host"))
        num_blocks = ceil(F.sum("weight") / self.block_weight).alias("blocks")
        cell_pairs = probes.groupBy("cell", "host").agg(num_blocks)
        cell_pairs = cell_pairs.join(
            cell_pairs.toDF("host", "cell", "host_blocks"), ["cell", "host"]
        )
        last_block = (
            "if(block = 0, host_blocks - 1, 0)"
            if first_block_only
            else "host_blocks - 1"
        )
        group_assignments = (
            probes.join(ws.table("sides", cell_pairs), ["cell", "host"])
            .selectExpr("*", "pmod(xxhash64(doc_id), blocks) AS block")
            .selectExpr("*", f"explode(sequence(0, {last_block})) AS host_block")
            .selectExpr(
                "doc_id",
                "array(cell, block) AS own",
                "array(host, host_block) AS other",
            )
            .selectExpr(
                "doc_id",
                "string(sort_array(array(own, other))) AS meeting",
                "own <= other AS on_left",
                "own >= other AS on_right",
            )
        )
        shingle_sets = profiles.filter("size(prefix) > 0").select(
            "doc_id", "copies", "n_shingles", "shared"
        )
        percent = self.percent
        grouped = shingle_sets.join(group_assignments, "doc_id").groupBy("meeting")
        schema = "doc_id long, root long, partners long"
        return ws.table(
            "links",
            grouped.applyInArrow(
                lambda rows: _verify_candidates(rows, percent), schema
            ),
        )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the text index of each hash."""
    words = split_words(pc.ascii_lower(texts))
    shingles, text_indices, _ = words.windows(shingle_words, whole_if_short=True)
    for start, end in pairwise(find_run_offsets(text_indices)):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], text_indices[is_first]


def _build_prefix_columns(
    num_texts: int,
    shingles: np.ndarray,
    text_indices: np.ndarray,
    doc_freqs: np.ndarray,
    percent: int,
) -> dict[str, pa.Array | np.ndarray]:
    sizes = np.bincount(text_indices, minlength=num_texts)
    is_shared = doc_freqs > 1
    shared_sizes = np.bincount(text_indices[is_shared], minlength=num_texts)
    # A match must share this many shingles, so it must contain at least one prefix shingle.
    min_overlap = -(-sizes * percent // 100)
    shared_sizes[shared_sizes < min_overlap] = 0
    selected = np.flatnonzero(is_shared & (shared_sizes > 0)[text_indices])
    selected = selected[np.lexsort((doc_freqs[selected], text_indices[selected]))]
    selected_text_indices, ranks = enumerate_runs(shared_sizes)
    in_prefix = ranks <= (shared_sizes - min_overlap)[selected_text_indices]
    prefix_offsets = counts_to_offsets(
        np.bincount(selected_text_indices[in_prefix], minlength=num_texts)
    )
    return {
        "n_shingles": sizes,
        "weight": shared_sizes + SET_WEIGHT_OVERHEAD,
        "shared": pack(shingles[selected], counts_to_offsets(shared_sizes)),
        "prefix": pa.ListArray.from_arrays(
            prefix_offsets, shingles[selected[in_prefix]].view(np.int64)
        ),
    }


def _verify_candidates(candidates: pa.Table, percent: int) -> pa.Table:
    candidates = candidates.sort_by("doc_id")
    ids, copies, sizes, on_left, on_right = (
        candidates[name].to_numpy()
        for name in ("doc_id", "copies", "n_shingles", "on_left", "on_right")
    )
    src = dst = np.empty(0, np.int64)
    if on_left.any() and on_right.any():
        shingles, offsets = unpack_arrays(candidates["shared"], np.uint64)
        # Sets with the same MinHash tend to be similar, so grouping them keeps tree nodes selective.
        order = np.lexsort((sizes, np.minimum.reduceat(shingles, offsets[:-1])))
        right = None if (on_left & on_right).all() else order[on_right[order]]
        bitmaps = build_token_bitmaps(shingles, offsets)
        src, dst = find_similar_pairs(
            bitmaps, sizes, order[on_left[order]], right, percent
        )
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    roots = ids[find_local_roots(len(ids), src, dst)]
    return pa.table({"doc_id": ids, "root": roots, "partners": degrees}).filter(
        degrees > 0
    )
