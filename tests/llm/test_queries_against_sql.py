from modelmill.llm import queries, queries_sql
from modelmill.sources.tables import table_path
from tests.support import assert_matches_sql


def with_corpus_ctes(sql, data_dir):
    ctes = ", ".join(
        f"{name} AS (FROM '{table_path(data_dir, name)}')"
        for name in ("documents", "benchmark")
    )
    return f"WITH {ctes} FROM ({sql})"


def test_near_duplicates(spark, medium):
    assert_matches_sql(
        queries.near_duplicates(spark, medium),
        with_corpus_ctes(queries_sql.NEAR_DUPLICATES_SQL, medium),
        medium,
    )


def test_contamination(spark, small):
    assert_matches_sql(
        queries.contamination(spark, small),
        with_corpus_ctes(queries_sql.CONTAMINATION_SQL, small),
        small,
    )
