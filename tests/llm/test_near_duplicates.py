import random
from itertools import combinations

import pytest

from modelmill import execution
from modelmill.llm.dedup import near_duplicates
from modelmill.llm.dedup.components import connected_components
from modelmill.llm.dedup.crowds import finish_components
from modelmill.llm.dedup.forest import LSHForest
from modelmill.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from modelmill.llm.dedup.shingles import SimilarityRule
from modelmill.llm.documents import with_struct_fields
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def find_near_duplicate_pairs(docs, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in docs}
    return {
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    }


def reference_near_duplicates(docs, width):
    labels = {doc_id: doc_id for doc_id, _ in docs}
    for a, b in find_near_duplicate_pairs(docs, width):
        low, high = sorted((labels[a], labels[b]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return sorted(
        (i, len(shingle_set(text, width)), labels[i], labels[i] == i)
        for i, text in docs
    )


def make_mixed_corpus():
    """Generate exact duplicates, many variants of an omitted text, shared boilerplate, an edit chain and isolated pairs."""
    rng = random.Random(1)
    original, boilerplate, chain_text = (generate_text(rng, 150) for _ in range(3))
    texts = [generate_text(rng, 60)] * 100
    texts += [apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(200)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(12, 80))}" for _ in range(100)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(30)]
    for _ in range(40):
        texts += [
            text := generate_text(rng, 100),
            apply_random_edits(rng, text, rng.randint(1, 4)).upper(),
        ]
    return list(zip(rng.sample(range(1, 10_000), len(texts)), texts))


def test_groups_match_brute_force(table):
    docs = make_mixed_corpus() + make_edge_case_rows()
    assert rows(
        near_duplicate_groups(table(DOC_SCHEMA, *docs), SimilarityRule(4))
    ) == reference_near_duplicates(docs, 4)


def test_groups_match_brute_force_with_small_arrow_batches_and_no_broadcast(
    spark, table, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_LOOKUP_ROWS", -1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        docs = make_mixed_corpus()
        assert rows(
            near_duplicate_groups(table(DOC_SCHEMA, *docs).repartition(5))
        ) == reference_near_duplicates(docs, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_lsh_forest_finds_isolated_pairs_without_exact_search(table, monkeypatch):
    rng = random.Random(2)
    texts = [generate_text(rng, 80) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 2) for text in texts]
    monkeypatch.setattr(
        near_duplicates, "finish_components", lambda components, *_: components
    )
    docs = list(enumerate(texts))
    assert rows(
        near_duplicate_groups(table(DOC_SCHEMA, *docs), SimilarityRule(4))
    ) == reference_near_duplicates(docs, 4)


def test_candidate_count_is_linear_in_cluster_size(table):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    docs = table(
        DOC_SCHEMA,
        *((doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(1500)),
    )
    candidates, dense_bucket_docs = LSHForest().search(
        with_struct_fields(docs, SimilarityRule().sketch("text", 24, 42)), 80
    )
    assert dense_bucket_docs.count() == 1500
    assert 1499 <= candidates.count() <= 3 * 1500


def test_exact_search_finds_all_components_without_lsh_forest(table):
    docs = make_mixed_corpus()[100:]
    shingles_df = execution.materialize(
        table(DOC_SCHEMA, *docs).select(
            "doc_id", SimilarityRule(4).shingles("text").alias("shingles")
        )
    )
    components_df = finish_components(
        table("doc_id long, partner long"),
        shingles_df.select("doc_id"),
        shingles_df,
        SimilarityRule(4),
    )
    assert rows(components_df) == [
        (doc_id, component_id)
        for doc_id, _, component_id, is_canonical in reference_near_duplicates(docs, 4)
        if not is_canonical
    ]


def test_outliers_are_not_compared_with_entire_cluster(table, monkeypatch):
    rng = random.Random(5)
    original_confirm = SimilarityRule.confirm
    pair_counts = []

    def confirm_spy(self, pairs, shingles_df):
        pair_counts.append(pairs.count())
        return original_confirm(self, pairs, shingles_df)

    monkeypatch.setattr(SimilarityRule, "confirm", confirm_spy)
    original = generate_text(rng, 150)
    docs = list(
        enumerate(
            [
                original,
                *(
                    apply_random_edits(rng, original, rng.randint(1, 6))
                    for _ in range(2000)
                ),
            ]
        )
    )
    assert rows(
        near_duplicate_groups(table(DOC_SCHEMA, *docs), SimilarityRule(4)).filter(
            "doc_id = 0"
        )
    ) == [(0, 147, 0, True)]
    assert sum(pair_counts) < 10 * len(docs)


def test_similarity_threshold_is_inclusive(table):
    docs = table(
        DOC_SCHEMA, (1, "a b c d"), (2, "a b c d e"), (3, "u v w"), (4, "u v w x")
    )
    assert rows(
        near_duplicate_groups(docs, SimilarityRule(1)), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_connected_components_handles_long_chain_with_random_ids(table):
    ids = random.Random(4).sample(range(-500, 500), 200)
    edges = table(
        "doc_id long, partner long",
        *zip(ids, ids[1:]),
        (900, 901),
        (901, 900),
        (902, 902),
    )
    assert rows(connected_components(edges)) == [
        (i, min(ids)) for i in sorted(ids)[1:]
    ] + [(901, 900)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(table):
    schema = f"{DOC_SCHEMA}, kept string, `dropped_id` int, `a.b` int, row int"
    texts = [(1, "same words")] * 2 + [
        (2, "Same words"),
        (3, "a"),
        (3, "b"),
        (None, "same words"),
        (4, None),
    ]
    docs = table(schema, *((doc_id, text, "no", 4, None, 7) for doc_id, text in texts))
    assert rows(near_duplicate_groups(docs)) == [
        (None, 1, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 0, 4, True),
    ]
    expected = [(None, "same words"), (1, "same words"), (3, "b"), (4, None)]
    assert rows(drop_near_duplicates(docs)) == [
        (doc_id, text, "no", 4, None, 7) for doc_id, text in expected
    ]


@pytest.mark.parametrize("docs", [[], [(5, "alone")]])
def test_handles_empty_or_single_document_input(table, docs):
    assert rows(
        near_duplicate_groups(table(DOC_SCHEMA, *docs))
    ) == reference_near_duplicates(docs, 5)
