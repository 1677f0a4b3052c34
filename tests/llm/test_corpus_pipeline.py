import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(0)
CLEAN_TEXTS = [generate_text(RNG, RNG.randint(150, 300)) for _ in range(150)]
BENCHMARK_QUESTION = generate_text(RNG, 30)
# Synthetic low-quality texts and a fake password.
LOW_QUALITY_TEXTS = [
    generate_text(RNG, 80).upper().replace(" ", "!! ") for _ in range(30)
]
TEXT_WITH_SECRET = f"{generate_text(RNG, 300)} password=hunter2hunter2 end"
INJECTED_TEXTS = [
    TEXT_WITH_SECRET,
    CLEAN_TEXTS[0],
    apply_random_edits(RNG, CLEAN_TEXTS[1], 1),
    f"{generate_text(RNG, 100)} {BENCHMARK_QUESTION}",
]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + INJECTED_TEXTS + LOW_QUALITY_TEXTS
    docs = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(text not in LOW_QUALITY_TEXTS), 0)
        for doc_id, text in enumerate(texts)
        if doc_id % 2
    ]
    table(DOCUMENTS_SCHEMA, *docs).write.parquet(f"{path}/documents.parquet")
    table("doc_id long, quality int, toxic int", *labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table("item_id long, text string", (0, BENCHMARK_QUESTION)).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_packs_only_clean_deduplicated_redacted_documents(spark, folder):
    chunks = rows(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")
    expected = [
        *CLEAN_TEXTS,
        TEXT_WITH_SECRET.replace("password=hunter2hunter2", "[ASSIGN]"),
    ]
    assert [
        (doc_id, np.frombuffer(token_ids, "<u4").tolist())
        for doc_id, token_ids in chunks
    ] == [
        (doc_id, reference_token_ids(text) + [2])
        for doc_id, text in enumerate(expected)
    ]


def test_interrupted_run_resumes_from_failed_stage(
    spark, folder, small, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def run_stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, run_stage

    first = make_stage("first", "doc_id < 4")
    last = make_stage("last", "doc_id > 0")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first, make_stage("middle", "assert_true(doc_id != 2) IS NULL"), last],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, make_stage("middle", "doc_id != 2"), last]
    )
    for _ in range(2):
        assert rows(corpus_pipeline.run(spark, folder, str(tmp_path)), "doc_id") == [
            (1,),
            (3,),
        ]
    assert started_stages == ["first", "middle", "middle", "last"]
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, small, str(tmp_path))


def test_redaction_updates_n_chars(spark, table, folder):
    docs = table(
        DOCUMENTS_SCHEMA,
        (1, TEXT_WITH_SECRET, "en", "a", len(TEXT_WITH_SECRET)),
        (2, None, None, None, None),
    )
    masked_df = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert rows(masked_df.selectExpr("n_chars", "length(text)")) == [
        (None, None),
        (len(TEXT_WITH_SECRET) - 15, len(TEXT_WITH_SECRET) - 15),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, table, folder, name, stage
):
    docs = [
        *make_edge_case_rows(),
        (1, CLEAN_TEXTS[2]),
        (1, CLEAN_TEXTS[2]),
        (None, CLEAN_TEXTS[3]),
    ]
    docs_df = table(
        f"{DOCUMENTS_SCHEMA}, kept int, site int, start int",
        *((*doc, None, None, None, 1, 2, 3) for doc in docs),
    )
    result = stage(spark, docs_df, folder)
    assert {(1,), (None,)} <= set(rows(result, "doc_id"))
    assert name == "packing" or result.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert rows(stage(spark, table(DOCUMENTS_SCHEMA), folder)) == []
