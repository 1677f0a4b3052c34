import hashlib
import random
import re

import pytest

from modelmill.llm import queries
from modelmill.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, generate_text
from tests.support import physical_plan, read_records, rows

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return sorted(results)


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(automaton_words=300)]
)
def test_contamination_matches_brute_force_with_one_or_multiple_automata(table, rule):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(rng, rng.choice([2, 12, 13, 14, 40])))
        for item_id in range(40)
    ]
    items += [
        items[3],
        (100, items[4][1]),
        (None, "no id"),
        (101, None),
        (102, "?!"),
        (103, "la " * 15),
        (104, "ONE"),
    ]
    docs = [*make_edge_case_rows(), (1, "la " * 40), (2, "No-ID"), (3, "no"), (4, "id")]
    for doc_id in range(5, 300):
        excerpts = [
            " ".join(text.split()[rng.randint(0, 2) :])
            for _, text in rng.sample(items[:40], 2)
        ]
        docs.append(
            (
                doc_id,
                f"{excerpts[0].title()}\n{generate_text(rng, rng.choice([0, 5, 400]))} ({excerpts[1]})",
            )
        )
    result = find_contamination(
        table(DOC_SCHEMA, *docs).coalesce(2), table(ITEM_SCHEMA, *items), rule=rule
    )
    assert rows(result, *RESULT_COLUMNS) == reference_contamination(docs, items)


def test_passage_offsets_index_into_original_text(table):
    text = "\U0001f600é: WHAT is—no, What  is\nthe café's name?! Maybe forty-two"
    items = table(
        "item_id string, question string, answer string",
        ("q1", "what is the café s name", "Forty two"),
    )
    result = find_contamination(
        table(DOC_SCHEMA, (0, "é"), (1, text)).coalesce(1),
        items,
        ["question", "answer"],
    )
    [_, row] = result.collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "What  is\nthe café's name",
        "forty-two",
    ]
    assert row.item_ids == ["q1"]
    assert "Exchange" not in physical_plan(result)


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(table):
    clean_rows = [
        (2, "quoted" + " x" * 20, "mine"),
        (2, "quoted" + " x" * 20, "mine"),
        (None, None, None),
    ]
    docs = table(
        f"{DOC_SCHEMA}, findings string",
        (1, "quoted" + " x" * 19, "mine"),
        (None, "quoted", None),
        *clean_rows,
    )
    assert rows(drop_contaminated(docs, table(ITEM_SCHEMA, (0, "quoted")))) == [
        clean_rows[2],
        *clean_rows[:2],
    ]


def test_handles_empty_input(table):
    assert (
        rows(find_contamination(table(DOC_SCHEMA), table(ITEM_SCHEMA, (0, "a")))) == []
    )
    docs = table(f"{DOC_SCHEMA}, n_hit string", (1, "a b", "old"))
    assert rows(find_contamination(docs, table(ITEM_SCHEMA)), *RESULT_COLUMNS) == [
        (1, 2, 0, [], False)
    ]


def test_contamination_query_matches_brute_force(spark, medium):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_records(medium, "documents")]
    items = [
        (item["item_id"], item["text"]) for item in read_records(medium, "benchmark")
    ]
    assert rows(queries.contamination(spark, medium)) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in reference_contamination(
            docs, items
        )
    ]
