import random

from modelmill.llm.dedup.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    lz78_phrases,
)
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_column, rows


def test_lz78_phrases_match_known_examples():
    assert lz78_phrases("abababbaab") == {"a", "b", "ab", "abb", "aa"}
    assert lz78_phrases("") == set()


def test_fingerprint_similarity_estimates_jaccard_of_phrase_sets(table):
    rng = random.Random(0)
    text = generate_text(rng, 400)
    other_texts = [
        text,
        apply_random_edits(rng, text, 3),
        text[:1500],
        text + generate_text(rng, 400),
        generate_text(rng, 400),
        "0123456789" * 50,
    ]
    pairs = table(
        "id int, a string, b string",
        *((i, text, other) for i, other in enumerate(other_texts)),
    )
    fingerprints_df = pairs.select(
        "id", fingerprint("a", 1024).alias("a"), fingerprint("b", 1024).alias("b")
    )
    estimates = collect_column(
        fingerprints_df.withColumn("near", fingerprint_similarity("a", "b")), "near"
    )
    for estimate, other in zip(estimates, other_texts):
        assert (
            abs(
                estimate
                - len(lz78_phrases(text) & lz78_phrases(other))
                / len(lz78_phrases(text) | lz78_phrases(other))
            )
            < 0.05
        )
    assert estimates[0] == 1.0


def test_fingerprint_depends_only_on_full_text(table):
    long_text = generate_text(random.Random(1), 400_000)
    docs = [
        *make_edge_case_rows(),
        (None, "one"),
        (7, long_text),
        (7, long_text),
        (8, long_text + long_text.upper()),
    ]
    fingerprints_df = fingerprint_documents(
        table(
            f"{DOC_SCHEMA}, fingerprint int", *((*doc, 0) for doc in docs)
        ).repartition(3)
    )
    text_fingerprints = {
        (text or "", bytes(value))
        for text, value in fingerprints_df.select("text", "fingerprint").collect()
    }
    assert fingerprints_df.count() == len(docs)
    assert (
        len(text_fingerprints)
        == len(dict(text_fingerprints))
        == len(set(dict(text_fingerprints).values()))
    )
    assert dict(text_fingerprints)[""] == bytes(256)


def test_handles_empty_input(table):
    assert rows(fingerprint_documents(table(DOC_SCHEMA))) == []
