"""Near-duplicate document detection and removal.

1. Documents with identical shingle sets are reduced to one representative, so exact duplicates add no further work.
2. An LSH forest over the representatives generates candidate pairs, which are verified on their full shingle sets.
3. In dense regions of the forest, an exact filter finds every remaining edge that could merge two components.

Only fixed-size sketches are shuffled for the whole corpus. Full sets are materialized only where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, first

from modelmill.execution import lookup_table, materialize
from modelmill.llm.dedup.components import connected_components
from modelmill.llm.dedup.crowds import finish_components
from modelmill.llm.dedup.forest import LSHForest
from modelmill.llm.dedup.shingles import SimilarityRule, paired_doc_ids
from modelmill.llm.documents import deduplicate_documents, with_struct_fields


def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component of near-duplicates, and that document is kept.
    Null, empty or blank texts never match, not even each other. Long texts are not truncated. Duplicate rows count
    once, as in :func:`deduplicate_documents`. A row with a null id never matches and is kept, with a null
    component. Other columns are ignored. Empty input gives empty output.
    """
    return _assign_groups(
        deduplicate_documents(docs.select("doc_id", "text")), rule, forest
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return one row for each document kept by :func:`near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_documents(docs)
    dropped_ids = (
        _assign_groups(docs.select("doc_id", "text"), rule, forest)
        .filter("NOT kept")
        .select("doc_id")
    )
    dropped_ids = lookup_table(dropped_ids.toDF("dropped_id"))
    return docs.join(
        dropped_ids, docs["doc_id"] == dropped_ids["dropped_id"], "left_anti"
    )


def _assign_groups(
    docs: DataFrame, rule: SimilarityRule, forest: LSHForest
) -> DataFrame:
    docs = docs.withColumn("doc_id", col("doc_id").cast("long"))
    sketches = materialize(
        with_struct_fields(docs, rule.sketch("text", forest.trees, forest.seed)).drop(
            "text"
        )
    )
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_copies"),
            first("n_shingles").alias("n_shingles"),
            first("signature").alias("signature"),
        )
    )
    components = _find_components(docs, distinct_sets, rule, forest)
    duplicate_sets = distinct_sets.filter("n_copies > 1").selectExpr(
        "set_key", "doc_id AS original"
    )
    return (
        sketches.join(lookup_table(duplicate_sets), "set_key", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "nvl2(doc_id, coalesce(original, doc_id), NULL) AS original",
        )
        .join(lookup_table(components.toDF("original", "smallest")), "original", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, original) AS component_id"
        )
        .withColumn("kept", equal_null("doc_id", "component_id"))
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, rule: SimilarityRule, forest: LSHForest
) -> DataFrame:
    """Map each sketched document to the minimum id in its connected component, omitting self-edges."""
    candidates, dense_ids = forest.search(sketches, rule.percent)
    required_ids = paired_doc_ids(candidates).union(dense_ids).distinct()
    texts = docs.join(lookup_table(required_ids), "doc_id", "left_semi")
    shingle_sets = materialize(
        texts.select("doc_id", rule.shingles("text").alias("shingles"))
    )
    return finish_components(
        connected_components(rule.confirm(candidates, shingle_sets)),
        dense_ids,
        shingle_sets,
        rule,
    )
