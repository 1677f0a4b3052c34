import pytest

from modelmill.llm.documents import deduplicate_documents
from tests.llm.corpus import DOC_SCHEMA
from tests.support import assert_same_rows, physical_plan, rows

EXPECTED_ROWS = [
    (None, "a", 0),
    (None, "b", 0),
    (1, "only", 0),
    (2, "same", 0),
    (3, "z", 2),
    (4, None, 0),
]
DUPLICATE_ROWS = [
    (None, "a", 0),
    *[(2, "same", 0)] * 50,
    (3, "y", 3),
    (3, "z", 1),
    (3, None, 4),
    (4, None, 0),
]


@pytest.mark.parametrize("max_lookup_rows", [0, 100])
def test_keeps_one_row_per_document_regardless_of_lookup_limit(table, max_lookup_rows):
    docs = table(f"{DOC_SCHEMA}, repeated_id int", *DUPLICATE_ROWS, *EXPECTED_ROWS)
    assert_same_rows(rows(deduplicate_documents(docs, max_lookup_rows)), EXPECTED_ROWS)


def test_avoids_full_shuffle_when_few_ids_are_duplicated(spark, table, tmp_path):
    table(f"{DOC_SCHEMA}, count int", *DUPLICATE_ROWS, *EXPECTED_ROWS).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_df = deduplicate_documents(spark.read.parquet(str(tmp_path / "docs")))
    assert "hashpartitioning" not in physical_plan(deduplicated_df)
    assert_same_rows(rows(deduplicated_df), EXPECTED_ROWS)
