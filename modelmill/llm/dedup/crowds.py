"""Exact similarity join for dense regions, using prefix and positional filtering (Xiao, Wang, Lin and Yu 2008).

Only cross-component pairs can still change the result. Shingles are ordered by ascending frequency. If a document
has r shingles remaining from the first one it shares with another, their overlap is at most r, which bounds the
other document's size. Boilerplate sorts last in every document and so generates no candidates, and duplicates that
are already connected are never compared.

An outlier near a large cluster may pass the filters with most of its members, although one edge is enough. It is
therefore compared with each shingle's most typical documents first, and the probe widens only while many pairs remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, row_number, struct

from modelmill.execution import lookup_table, materialize, materialize_with_count
from modelmill.llm.dedup.components import connected_components
from modelmill.llm.dedup.shingles import SimilarityRule, paired_doc_ids

PROBE_WIDTHS = (3, 48, 768)
PAIRS_PER_DOCUMENT = 8
CANDIDATE_FILTER = "reach >= other_size AND other_reach >= size"


def finish_components(
    components: DataFrame,
    docs: DataFrame,
    shingle_sets: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Merge the ``components`` connected by near-duplicate ``docs``, comparing their ``shingles`` in ``shingle_sets``.

    The final pass verifies every remaining candidate pair, so no edge is missed.
    """
    doc_shingles = shingle_sets.join(
        lookup_table(_with_component_ids(docs, components)), "doc_id"
    )
    postings, _ = materialize_with_count(_prefix_postings(doc_shingles, rule.percent))
    candidate_docs, n_candidate_docs = materialize_with_count(
        postings.select("doc_id").distinct()
    )
    if not n_candidate_docs:
        return components
    max_postings = postings.groupBy("shingle").count().agg(F.max("count")).first()[0]

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        paired_sets = materialize(
            shingle_sets.join(
                lookup_table(paired_doc_ids(pairs).distinct()), "doc_id", "left_semi"
            )
        )
        edges, n_edges = materialize_with_count(rule.confirm(pairs, paired_sets))
        return connected_components(components.union(edges)) if n_edges else components

    for width in PROBE_WIDTHS:
        probes, n_probes = materialize_with_count(_probe_pairs(postings, width))
        if (
            max_postings <= width
            or n_probes * max_postings / width <= PAIRS_PER_DOCUMENT * n_candidate_docs
        ):
            break
        components = verify_and_merge(probes)
        relabelled = postings.drop("component").join(
            lookup_table(_with_component_ids(candidate_docs, components)), "doc_id"
        )
        postings, _ = materialize_with_count(relabelled)
    pairs, n_pairs = materialize_with_count(_remaining_pairs(postings))
    return verify_and_merge(pairs) if n_pairs else components


def _with_component_ids(docs: DataFrame, components: DataFrame) -> DataFrame:
    return docs.join(components, "doc_id", "left").selectExpr(
        *docs.columns, "coalesce(partner, doc_id) AS component"
    )


def _prefix_postings(doc_shingles: DataFrame, threshold_pct: int) -> DataFrame:
    """Index the shingles that could be the first one a document shares with a near-duplicate in another component.

    ``reach`` is the upper bound on that near-duplicate's size, and ``typicality`` is the mean frequency of the
    document's shingles.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = doc_shingles.select("doc_id", "component", size, "shingles")
    postings = postings.select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            F.min("size").alias("least_size"),
            (F.min("component") != F.max("component")).alias("is_contested"),
        )
        .filter("is_contested")
        .drop("is_contested")
    )
    doc_window = Window.partitionBy("doc_id")
    suffix_length = (
        row_number()
        .over(doc_window.orderBy(desc("frequency"), desc("shingle")))
        .cast("long")
    )
    return (
        postings.join(lookup_table(cross_component_shingles), "shingle")
        .withColumns(
            {
                "to_come": suffix_length,
                "typicality": F.sum("frequency").over(doc_window) / col("size"),
            }
        )
        .filter(f"100 * to_come >= {threshold_pct} * size")
        .withColumn(
            "reach",
            expr(f"({100 + threshold_pct} * to_come) DIV {threshold_pct} - size"),
        )
        .filter("reach >= least_size")
        .select("shingle", "doc_id", "component", "size", "reach", "typicality")
    )


def _probe_pairs(postings: DataFrame, width: int) -> DataFrame:
    """Return candidate pairs involving each shingle's top ``width`` documents by ``typicality``."""
    rank = row_number().over(
        Window.partitionBy("shingle").orderBy(desc("typicality"), "doc_id")
    )
    top_postings = lookup_table(
        postings.withColumn("place", rank).filter(col("place") <= width)
    )
    matches = (
        _with_other_prefix(postings)
        .join(top_postings, "shingle")
        .filter(f"component != other_component AND {CANDIDATE_FILTER}")
    )
    # Keep only the most typical match per component, so that an outlier is not paired with every cluster member.
    by_component = matches.groupBy("shingle", "doc_id", "other_component")
    best_match = F.max(struct("other_typicality", "other_doc_id"))["other_doc_id"]
    return (
        by_component.agg(best_match.alias("partner"))
        .selectExpr("partner AS doc_id", "doc_id AS partner")
        .distinct()
    )


def _remaining_pairs(postings: DataFrame) -> DataFrame:
    """Return all pairs that pass the filters. Components are joined first to avoid generating pairs within one."""
    component_bounds = postings.groupBy("shingle", "component").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    component_bounds, _ = materialize_with_count(component_bounds)
    # The unprefixed side is the smaller document, so it needs reach >= size, which prunes most postings.
    component_pairs = (
        component_bounds.filter("reach >= size")
        .join(_with_other_prefix(component_bounds), "shingle")
        .filter(f"component != other_component AND {CANDIDATE_FILTER}")
        .drop("size", "reach")
    )
    return (
        postings.filter("reach >= size")
        .join(lookup_table(component_pairs), ["shingle", "component"])
        .filter(CANDIDATE_FILTER)
        .drop("other_size", "other_reach")
        .join(_with_other_prefix(postings), ["shingle", "other_component"])
        .filter(
            f"(size < other_size OR size = other_size AND doc_id < other_doc_id) AND {CANDIDATE_FILTER}"
        )
        .selectExpr("doc_id", "other_doc_id AS partner")
        .distinct()
    )


def _with_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in postings.columns)
    )
