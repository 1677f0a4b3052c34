"""An LSH forest (Bawa, Condie and Ganesan 2005) implemented as a single distributed sort.

Each tree labels a document with eight MinHash digits. Sorting the labels puts the tree in leaf order, so documents
with the longest common prefix are adjacent. A *region* is a subtree at depth four. Within a region, each document
is assigned to the shallowest node that is small enough, and its neighbours in that node are its candidates.

Two documents with similarity s share a region in at least one tree with probability 1 - (1 - s^4)^trees. With 24
trees, this misses 3 pairs per million at 0.8, and 2 per 100 million at 0.85. Documents that share a small region
become candidates. A region too large to be a leaf is *dense*: only the top candidates are generated for its
documents, and their ids are returned so that an exact pass can find the remaining matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    isnotnull,
    posexplode,
    row_number,
    struct,
)

from modelmill.execution import lookup_table, map_batches, materialize
from modelmill.functions.draws import DEFAULT_SEED
from modelmill.llm.dedup.shingles import DIGITS_PER_BLOCK

REGION_DEPTH = DIGITS_PER_BLOCK
LABEL_DEPTH = 2 * DIGITS_PER_BLOCK
DIGIT_BITS = 64 // DIGITS_PER_BLOCK
DENSE_REGION_CANDIDATES = 2


@dataclass(frozen=True)
class LSHForest:
    trees: int = 24
    leaf_size: int = 8
    seed: int = DEFAULT_SEED

    def search(
        self, sketches: DataFrame, threshold_pct: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidate (``doc_id``, ``partner``) pairs and the ``doc_id`` of every document in a dense region.

        ``sketches`` has one signature block per tree. Pairs whose set sizes rule out a similarity of ``threshold_pct``
        are pruned. The number of candidates generated per document is bounded, regardless of region size.
        """
        labels = sketches.select(
            "doc_id",
            "n_shingles",
            "signature",
            posexplode("signature").alias("tree", "region"),
        )
        labels = labels.withColumn(
            "branch", get("signature", (col("tree") + 1) % self.trees)
        ).drop("signature")
        # Range-partition on the full sort key, including the id, so a region of identical labels does not cause skew.
        sort_cols = ["region", "tree", "branch", "doc_id"]
        sorted_labels = labels.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        schema = "doc_id long, partner long, region long, weight long"
        scan_results = materialize(
            map_batches(
                sorted_labels,
                lambda batches: self._walk(batches, threshold_pct),
                schema,
            )
        )

        dense_members = scan_results.filter("partner IS NULL").select(
            "doc_id", "region", "weight"
        )
        dense_docs = lookup_table(
            dense_members.groupBy("doc_id").agg(F.sum("weight").alias("centrality"))
        )
        neighbours = _select_candidate_pairs(
            scan_results.filter("partner IS NOT NULL"), dense_docs
        )
        pairs = neighbours.unionByName(_find_hubs(dense_members, dense_docs)).filter(
            "doc_id != partner"
        )
        return lookup_table(pairs.distinct()), dense_docs.select("doc_id")

    def _walk(
        self, batches: Iterator[pa.RecordBatch], threshold_pct: int
    ) -> Iterator[pa.RecordBatch]:
        """Scan a sorted partition in chunks of complete regions. Only dense regions may be split across chunks."""
        buffered, starts_open = None, True
        for batch in batches:
            rows = batch if buffered is None else pa.concat_batches([buffered, batch])
            last_region_start = np.flatnonzero(
                np.append(True, _common_prefix_lengths(rows) == 0)
            )[-1]
            ends_open = len(rows) - last_region_start > self.leaf_size
            split_index = len(rows) if ends_open else last_region_start
            if split_index:
                yield from self._visit(
                    rows[:split_index], starts_open, ends_open, threshold_pct
                )
                starts_open = ends_open
            buffered = rows[split_index:]
        if buffered:
            yield from self._visit(buffered, starts_open, True, threshold_pct)

    def _visit(
        self,
        rows: pa.RecordBatch,
        starts_open: bool,
        ends_open: bool,
        threshold_pct: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield dense-region members weighted by node sizes, and candidate pairs weighted by common prefix length.

        A region at an open chunk boundary may continue in another task, so it is treated as dense.
        """
        ids, sizes, regions = (
            rows[name].to_numpy() for name in ("doc_id", "n_shingles", "region")
        )
        prefix_lengths = _common_prefix_lengths(rows)
        depths = np.full(len(rows), REGION_DEPTH)
        centrality = np.zeros(len(rows), np.int64)
        for depth in range(REGION_DEPTH, LABEL_DEPTH + 1):
            nodes = np.append(0, np.cumsum(prefix_lengths < depth))
            node_sizes = np.bincount(nodes)[nodes]
            depths += (node_sizes > self.leaf_size) & (depth < LABEL_DEPTH)
            centrality += node_sizes

        nodes = np.append(0, np.cumsum(prefix_lengths == 0))
        is_dense = (
            (depths > REGION_DEPTH)
            | (starts_open & (nodes == 0))
            | (ends_open & (nodes == nodes[-1]))
        )
        yield _build_candidate_batch(
            ids[is_dense], None, regions[is_dense], centrality[is_dense]
        )

        pair_prefix_lengths = prefix_lengths
        for step in range(1, min(self.leaf_size, len(rows))):
            min_sizes = np.minimum(sizes[:-step], sizes[step:])
            max_sizes = np.maximum(sizes[:-step], sizes[step:])
            left = np.flatnonzero(
                (pair_prefix_lengths >= depths[:-step])
                & (100 * min_sizes >= threshold_pct * max_sizes)
            )
            left_ids, right_ids = ids[left], ids[left + step]
            yield _build_candidate_batch(
                np.maximum(left_ids, right_ids),
                np.minimum(left_ids, right_ids),
                None,
                pair_prefix_lengths[left],
            )
            pair_prefix_lengths = np.minimum(
                pair_prefix_lengths[:-1], prefix_lengths[step:]
            )


def _common_prefix_lengths(rows: pa.RecordBatch) -> np.ndarray:
    """Return the number of leading digits each label shares with the next, or 0 at a region boundary."""
    trees, regions, branches = (
        rows[name].to_numpy() for name in ("tree", "region", "branch")
    )
    diff_bits = (branches[1:] ^ branches[:-1]).view(np.uint64)
    branch_prefix_lengths = sum(
        diff_bits >> np.uint64(DIGIT_BITS * digit) == 0
        for digit in range(DIGITS_PER_BLOCK)
    )
    return np.where(
        (regions[1:] == regions[:-1]) & (trees[1:] == trees[:-1]),
        REGION_DEPTH + branch_prefix_lengths,
        0,
    )


def _build_candidate_batch(
    doc_ids: np.ndarray,
    partners: np.ndarray | None,
    regions: np.ndarray | None,
    weights: np.ndarray,
) -> pa.RecordBatch:
    columns = {
        "doc_id": doc_ids,
        "partner": partners,
        "region": regions,
        "weight": weights,
    }
    nulls = pa.nulls(len(doc_ids), pa.int64())
    return pa.record_batch(
        {name: nulls if values is None else values for name, values in columns.items()}
    )


def _select_candidate_pairs(pairs: DataFrame, dense_docs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping only the top few per document by weight when both sides are in dense regions."""
    partners = dense_docs.select(
        col("doc_id").alias("partner"), col("centrality").alias("partner_centrality")
    )
    rank_window = Window.partitionBy("doc_id", "both_crowded").orderBy(
        desc("weight"), "partner"
    )
    return (
        pairs.groupBy("doc_id", "partner")
        .agg(F.sum("weight").alias("weight"))
        .join(partners, "partner", "left")
        .join(dense_docs, "doc_id", "left")
        .withColumn(
            "both_crowded", isnotnull("centrality") & isnotnull("partner_centrality")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(f"NOT both_crowded OR place <= {DENSE_REGION_CANDIDATES}")
        .select("doc_id", "partner")
    )


def _find_hubs(dense_members: DataFrame, dense_docs: DataFrame) -> DataFrame:
    """Pair each dense-region document with the highest-centrality document in any of its dense regions.

    Edited copies may match their original but not each other, and the original tends to fall in the largest nodes
    of every tree.
    """
    hubs = (
        dense_members.join(dense_docs, "doc_id")
        .groupBy("region")
        .agg(F.max(struct("centrality", "doc_id")).alias("hub"))
    )
    return (
        dense_members.join(lookup_table(hubs), "region")
        .groupBy("doc_id")
        .agg(F.max("hub")["doc_id"].alias("partner"))
    )
