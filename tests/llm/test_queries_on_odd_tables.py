"""Every ready-made query answers for every document when all of its tables are odd, or empty."""

import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from modelmill.execution import run_concurrently
from modelmill.llm import queries
from tests.llm.corpus import make_edge_case_rows, generate_text

PER_DOCUMENT_QUERIES = [
    queries.near_duplicates,
    queries.token_counts,
    queries.packed_pieces,
    queries.page_texts,
    queries.secrets,
    queries.contamination,
    queries.document_quality,
    queries.stored_tokens,
    queries.personal_data,
]
# The names of result and working columns, in any case, and two that need quoting.
CONFLICTING_COLUMNS = """n_tokens N_BYTES start length offset kept keep component_id secrets pii spans findings n_words contaminated
    item_ids record row site host path log_odds flags terms count group dropped_id dotted.name back`tick""".split()
TEXT = generate_text(random.Random(0), 200)
DOC_ROWS = [
    *make_edge_case_rows(),
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (None, TEXT),
    (None, None),
]


def write_tables(folder, n_rows=None):
    ids = pa.array([doc_id for doc_id, _ in DOC_ROWS], pa.int64())
    texts = pa.array([text for _, text in DOC_ROWS])
    names = pa.array([(None, "", "a")[row % 3] for row in range(len(DOC_ROWS))])
    flags = pa.array([(None, 0, 1, 1)[row % 4] for row in range(len(DOC_ROWS))])
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": names,
            "source": names[::-1],
            "n_chars": flags,
        },
        "pages": {"page_id": ids, "url": names, "html": texts},
        "labels": {
            "doc_id": ids,
            "quality": flags,
            "toxic": pa.nulls(len(DOC_ROWS), pa.int64()),
        },
        "benchmark": {"item_id": ids, "text": names},
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, names))[:n_rows],
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("n_rows", [None, 0], ids=["odd", "empty"])
def test_every_document_is_answered(spark, tmp_path, n_rows):
    folder = write_tables(tmp_path, n_rows)
    expected = {doc_id for doc_id, _ in DOC_ROWS[:n_rows]}

    def answered(query):
        return {row[0] for row in query(spark, folder).collect()}

    every_query = [corpus_pipeline.run, *PER_DOCUMENT_QUERIES]
    found = run_concurrently(
        spark, {query.__name__: partial(answered, query) for query in every_query}
    )
    packed = found.pop("run")
    assert found == dict.fromkeys(found, expected)
    assert (
        packed <= expected and bool(packed) == bool(expected) and not {1, 2} <= packed
    )
