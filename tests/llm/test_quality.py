import random

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col

from modelmill.llm.quality.model import fit_document_model
from modelmill.llm.quality.sites import (
    classify_documents,
    drop_rejected,
    parse_host_and_path,
)
from modelmill.llm.queries import DEFECTS, SITE_COLUMNS, read_table
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, generate_text
from tests.support import data_dir, rows

DOC_WITH_SOURCE_SCHEMA = f"{DOC_SCHEMA}, source string, lang string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


class StubLogOddsModel:
    """Stub document model that parses each text as its log odds of being junk."""

    base_log_odds = 0.0

    @property
    def detectors(self):
        return {"junk": self}

    def log_odds(self, text_col):
        return array(col(text_col).cast("double"))


def sample(rng, doc_id):
    """Generate a document and its labels: every fifth is uppercase junk, and every seventh has a made-up insult."""
    text = generate_text(rng, rng.randint(20, 200))
    is_junk = doc_id % 5 == 0
    is_toxic = doc_id % 7 == 0
    text = f"{text} {rng.choice(['grumblewart', 'snotterbog'])}" if is_toxic else text
    return (doc_id, text.upper().replace(" ", "!! ") if is_junk else text), (
        doc_id,
        1 - is_junk,
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def model(table):
    docs, labels = zip(
        *(sample(random.Random(doc_id), doc_id) for doc_id in range(400))
    )
    edge_case_labels = [labels[0], (1, None, None), (None, 0, 1), (9999, 0, 1)]
    return fit_document_model(
        table(DOC_SCHEMA, *docs, docs[0]),
        table(LABEL_SCHEMA, *labels, *edge_case_labels),
        DEFECTS,
        max_rows=300,
    )


def test_classifies_unseen_documents_by_quality_and_toxicity(table, model):
    docs, labels = zip(
        *(sample(random.Random(doc_id), doc_id) for doc_id in range(1000, 1300))
    )
    docs_df = table(
        DOC_WITH_SOURCE_SCHEMA, *((*doc, f"host{doc[0] % 3}", "en") for doc in docs)
    )
    expected = [
        (doc_id, quality == 1 and toxic == 0) for doc_id, quality, toxic in labels
    ]
    assert (
        rows(classify_documents(docs_df, model, **SITE_COLUMNS), "doc_id", "keep")
        == expected
    )


def test_held_out_accuracy_on_labelled_tables(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    fitted_model = fit_document_model(
        docs_df, labels_df.filter("doc_id % 4 > 0"), DEFECTS
    )
    classified_df = classify_documents(docs_df, fitted_model, **SITE_COLUMNS).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates_df = classified_df.groupBy("quality", "toxic").agg(
        avg(col("keep").cast("int"))
    )
    keep_rates = {row[:2]: row[2] for row in keep_rates_df.collect()}
    assert (
        keep_rates[1, 0] > 0.99 and keep_rates[0, 0] < 0.05 and keep_rates[1, 1] < 0.1
    )


def test_ambiguous_document_falls_back_to_path_then_host_then_corpus_prior(table):
    rng = random.Random(0)
    docs = [
        (
            None,
            str(8 if rng.random() < rate + shift else -8),
            f"{rate}-{host}",
            str(shift),
        )
        for rate in (0.2, 0.8)
        for host in range(5)
        for shift in (-0.15, 0, 0.15)
        for _ in range(100)
    ]
    docs += [(None, "8", "0.2-0", "spam")] * 100 + [(None, "8", "tiny", "a")]
    sites = [
        ("0.2-0", "spam"),
        ("0.2-0", "0"),
        ("0.2-1", "new"),
        ("0.8-1", "new"),
        ("new", "new"),
        ("tiny", "a"),
    ]
    docs += [(doc_id, "0", *site) for doc_id, site in enumerate(sites)]
    docs += [(6, "-8", "0.2-0", "spam"), (7, "8", "x", "y")]
    classified_df = classify_documents(
        table(DOC_WITH_SOURCE_SCHEMA, *docs), StubLogOddsModel(), **SITE_COLUMNS
    ).filter("doc_id IS NOT NULL")
    probabilities, priors = zip(
        *(
            row[1:]
            for row in rows(
                classified_df, "doc_id", "junk_probability", "junk_path_rate"
            )
        )
    )
    assert np.allclose(probabilities[:5], [0.97, 0.2, 0.2, 0.8, 0.516], atol=0.07)
    assert probabilities[4] < probabilities[5] < 0.9
    assert probabilities[6] < 0.1
    assert priors[7] == pytest.approx(priors[4])


def test_site_rates_shrink_to_corpus_rate_when_differences_are_noise(table):
    rng = random.Random(1)
    docs = [
        (i, str(8 if rng.random() < 0.3 else -8), f"host{i % 40}", f"path{i % 7}")
        for i in range(3000)
    ]
    rates = [
        rate
        for (rate,) in rows(
            classify_documents(
                table(DOC_WITH_SOURCE_SCHEMA, *docs), StubLogOddsModel(), **SITE_COLUMNS
            ),
            "junk_path_rate",
        )
    ]
    unpooled_rates = [
        np.mean([doc[1] == "8" for doc in docs[site::280]]) for site in range(280)
    ]
    assert np.var(rates) < 0.05 * np.var(unpooled_rates)
    assert np.mean(rates) == pytest.approx(0.3, abs=0.03)


def test_classification_and_filter_agree_on_edge_cases(table, model):
    clean_text = generate_text(random.Random(2), 100)
    docs = (
        [(*doc, None, None) for doc in make_edge_case_rows()]
        + [(1, clean_text, "a", None)] * 2
        + [(None, clean_text, None, "en")]
    )
    docs_df = table(
        f"{DOC_WITH_SOURCE_SCHEMA}, site int, log_odds int, keep int, n int",
        *((*doc, 1, 2, 3, 4) for doc in docs),
    )
    classified_df = classify_documents(docs_df, model, **SITE_COLUMNS)
    filtered_df = drop_rejected(docs_df, model, **SITE_COLUMNS)
    assert classified_df.filter("keep IS NOT NULL").count() == len(docs)
    assert rows(filtered_df, "doc_id") == rows(classified_df.filter("keep"), "doc_id")
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.filter(col("text") == clean_text)) == rows(
        docs_df.filter(col("text") == clean_text)
    )


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(table, model):
    docs_df = table(
        DOC_WITH_SOURCE_SCHEMA, *((*doc, "a", "en") for doc in make_edge_case_rows())
    )
    untrained_model = fit_document_model(docs_df, table(LABEL_SCHEMA), DEFECTS)
    assert rows(drop_rejected(docs_df, untrained_model, **SITE_COLUMNS)) == rows(
        docs_df
    )
    assert (
        rows(classify_documents(table(DOC_WITH_SOURCE_SCHEMA), model, **SITE_COLUMNS))
        == []
    )


def test_parses_host_and_path_from_urls(table):
    urls_df = table(
        "url string",
        ("https://WWW.Example.org/blog/1?x=2",),
        ("http://example.net/1",),
        ("::",),
        (None,),
    )
    sites = rows(urls_df.select(*parse_host_and_path("url")))
    assert sites == [(None, None)] * 2 + [("example.net", ""), ("example.org", "blog")]
