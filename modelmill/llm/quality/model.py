"""Document classifier with one logistic regression per defect, over style features and top keyword scores.

A keyword is a word or stem that is significantly more frequent in a defect's positive examples. A single insult can
make a text toxic, so the model uses a text's highest keyword scores rather than their sum.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, try_divide

from modelmill.arrays import build_list_array, lists_of_matrix, positions_within_groups
from modelmill.execution import materialize
from modelmill.functions.draws import DEFAULT_SEED, random_bits
from modelmill.llm.batches import map_texts
from modelmill.llm.documents import deduplicate_documents, with_struct_fields
from modelmill.llm.quality.features import N_STYLE_FEATURES, Features, extract_features

MAX_TRAINING_ROWS = 20_000
MAX_KEYWORDS = 2000
N_TOP_KEYWORDS = 4
MIN_KEYWORD_EXAMPLES = 3
MIN_CHI_SQUARE = 10.83  # Critical value for p = 0.001.
MIN_KEYWORD_LIFT = 3
L1_PENALTY = 0.5
TOLERANCE = 1e-3
MAX_STYLE_DISTANCE = 6


@dataclass(frozen=True)
class DefectDetector:
    """Binary classifier for a single defect."""

    base_log_odds: float  # Prior log odds of the defect in the training data.
    bias: float
    medians: np.ndarray
    spreads: np.ndarray
    cues: pa.StringArray
    strengths: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: Features) -> np.ndarray:
        text_indices, keyword_indices = features.occurrences(self.cues)
        style = (features.style - self.medians) / self.spreads
        return (
            self.bias
            + _build_design_matrix(style, text_indices, self.strengths[keyword_indices])
            @ self.weights
        )


@dataclass(frozen=True)
class DocumentModel:
    detectors: Mapping[str, DefectDetector]

    def log_odds(self, text: Column | str) -> Column:
        """Return an array with the log odds of each defect, using only the document's full text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_features(texts)
            return lists_of_matrix(
                np.column_stack(
                    [
                        detector.log_odds(features)
                        for detector in self.detectors.values()
                    ]
                )
            )

        return map_texts(score_batch, "array<double>", text)


def fit_document_model(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, str],
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> DocumentModel:
    """Fit on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    ``defects`` maps each defect name to an SQL condition on ``labels``, such as ``"quality = 0"``. A document is
    positive if the condition holds for any of its label rows, and is excluded for that defect if it is null for all
    of them. A defect without both positive and negative examples cannot be learned and is never predicted.
    """
    flags = array(
        *(F.max(expr(condition).cast("int")) for condition in defects.values())
    )
    doc_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(flags.alias("flags"))
    )
    sampled_labels = doc_labels.orderBy(
        random_bits("quality sample", seed, "doc_id"), "doc_id"
    ).limit(max_rows)
    sample = deduplicate_documents(
        materialize(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
    )
    keywords = _select_terms(sample, len(defects))
    all_keywords = pa.array(sorted(set().union(*keywords)), pa.string())

    def featurize(texts: pa.Array) -> pa.Array:
        features = extract_features(texts)
        fields = [lists_of_matrix(features.style), _term_lists(features, all_keywords)]
        return pa.StructArray.from_arrays(fields, ["style", "terms"])

    featurized = with_struct_fields(
        sample,
        map_texts(
            featurize, "struct<style: array<double>, terms: array<string>>", "text"
        ),
    )
    table = featurized.drop("text").toArrow().sort_by("doc_id")
    detectors = {}
    for index, name in enumerate(defects):
        rows = table.append_column(
            "flag", pc.list_element(table["flags"], index)
        ).filter(pc.field("flag").is_valid())
        detectors[name] = _fit_detector(rows, pa.array(keywords[index], pa.string()))
    return DocumentModel(detectors)


def _term_lists(
    features: Features, target_terms: pa.StringArray | None = None
) -> pa.ListArray:
    """Return the terms in each text, restricted to ``target_terms`` if given."""
    target_terms = features.terms().unique() if target_terms is None else target_terms
    text_indices, term_indices = features.occurrences(target_terms)
    return build_list_array(
        np.bincount(text_indices, minlength=len(features.style)),
        target_terms.take(term_indices),
    )


def _select_terms(sample: DataFrame, n_defects: int) -> list[list[str]]:
    """Select the terms most overrepresented in each defect's positive examples, using a chi-square test."""
    count_exprs = [
        f"count_if(flags[{index}] = {flag}) AS n{index}_{flag}"
        for index in range(n_defects)
        for flag in (0, 1)
    ]
    totals = sample.selectExpr(*count_exprs).first()
    terms = map_texts(
        lambda texts: _term_lists(extract_features(texts)), "array<string>", "text"
    )
    by_term = (
        sample.withColumn("terms", terms)
        .select("flags", explode("terms").alias("term"))
        .groupBy("term")
    )
    has_min_support = " OR ".join(
        f"n{index}_1 >= {MIN_KEYWORD_EXAMPLES}" for index in range(n_defects)
    )
    counts = materialize(by_term.agg(*map(expr, count_exprs)).filter(has_min_support))

    def select_top_terms(index: int) -> list[str]:
        n_neg, n_pos = (col(f"n{index}_{flag}").cast("double") for flag in (0, 1))
        total_neg = totals[f"n{index}_0"]
        total_pos = totals[f"n{index}_1"]
        n_rows = total_neg + total_pos
        n_with_term = n_neg + n_pos
        chi_square = try_divide(
            n_rows * (n_pos * total_neg - n_neg * total_pos) ** 2,
            n_with_term * (n_rows - n_with_term) * total_neg * total_pos,
        )
        significant = counts.filter(
            (n_pos * total_neg > MIN_KEYWORD_LIFT * n_neg * total_pos)
            & (chi_square >= MIN_CHI_SQUARE)
        )
        return [
            row.term
            for row in significant.orderBy(chi_square.desc(), "term")
            .limit(MAX_KEYWORDS)
            .collect()
        ]

    return [select_top_terms(index) for index in range(n_defects)]


def _fit_detector(rows: pa.Table, keywords: pa.StringArray) -> DefectDetector:
    labels = rows["flag"].to_numpy()
    if len(np.unique(labels)) < 2:
        fallback_log_odds = -np.log(len(labels) + 2)
        zero_weights = np.zeros(2 * N_STYLE_FEATURES + N_TOP_KEYWORDS)
        return DefectDetector(
            fallback_log_odds,
            fallback_log_odds,
            np.zeros(N_STYLE_FEATURES),
            np.ones(N_STYLE_FEATURES),
            keywords[:0],
            np.zeros(0),
            zero_weights,
        )
    base_rate = labels.mean()

    def score_keywords(n_pos: np.ndarray, n_neg: np.ndarray) -> np.ndarray:
        """Return each keyword's increase in log odds, smoothed with one pseudo-observation at the base rate."""
        return np.log((n_pos / base_rate + 1) / (n_neg / (1 - base_rate) + 1)).clip(
            0
        ) * (n_pos >= MIN_KEYWORD_EXAMPLES)

    terms = rows["terms"].combine_chunks()
    keyword_indices = pc.index_in(terms.flatten(), keywords)
    text_indices, keyword_indices = (
        pc.list_parent_indices(terms).filter(keyword_indices.is_valid()).to_numpy(),
        keyword_indices.drop_null().to_numpy(),
    )
    n_pos, n_neg = (
        np.bincount(keyword_indices, indicator[text_indices], len(keywords))
        for indicator in (labels, 1 - labels)
    )
    # Use leave-one-out scores to avoid target leakage, which would make chance words look predictive.
    loo_scores = score_keywords(
        n_pos[keyword_indices] - labels[text_indices],
        n_neg[keyword_indices] - (1 - labels[text_indices]),
    )

    style = pc.list_flatten(rows["style"]).to_numpy().reshape(-1, N_STYLE_FEATURES)
    medians = np.median(style, axis=0)
    scales = np.maximum(style.std(axis=0), 0.01)
    bias, weights = _fit_lasso(
        _build_design_matrix((style - medians) / scales, text_indices, loo_scores),
        labels,
    )
    return DefectDetector(
        np.log(base_rate / (1 - base_rate)),
        bias,
        medians,
        scales,
        keywords,
        score_keywords(n_pos, n_neg),
        weights,
    )


def _build_design_matrix(
    style: np.ndarray, text_indices: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Build one row per text: scaled style deviations above and below the median, then the top keyword scores."""
    order = np.lexsort((-scores, text_indices))
    ranks = positions_within_groups(text_indices[order])
    top_scores = np.zeros((len(style), N_TOP_KEYWORDS))
    top_indices = order[ranks < N_TOP_KEYWORDS]
    top_scores[text_indices[top_indices], ranks[ranks < N_TOP_KEYWORDS]] = scores[
        top_indices
    ]
    return np.hstack(
        [np.hstack([style, -style]).clip(0, MAX_STYLE_DISTANCE), top_scores]
    )


def _fit_lasso(
    design_matrix: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularized logistic regression and return its bias and non-negative weights.

    Uses coordinate descent with Newton steps, accepting only steps that reduce the loss. Stops when a full pass over
    the weights gives a relative improvement of at most ``TOLERANCE``.
    """
    signed_features = np.vstack([np.ones(len(labels)), design_matrix.T]) * (
        2 * labels - 1
    )
    weights = np.zeros(len(signed_features))
    margins = np.zeros(len(labels))
    loss = np.inf
    while True:
        for index, feature in enumerate(np.ascontiguousarray(signed_features)):
            errors = (1 - np.tanh(margins / 2)) / 2
            penalty = L1_PENALTY * (index > 0)
            step = (errors @ feature - penalty) / (
                (errors * (1 - errors)) @ feature**2 + 1e-9
            )
            step = max(step, -weights[index]) if index else step
            while abs(step) > 1e-6:
                new_margins = margins + step * feature
                if _log_loss(new_margins) + penalty * step < _log_loss(margins):
                    weights[index], margins = weights[index] + step, new_margins
                    break
                step /= 2
        previous_loss = loss
        loss = _log_loss(margins) + L1_PENALTY * weights[1:].sum()
        if previous_loss - loss <= TOLERANCE * loss:
            return weights[0], weights[1:]


def _log_loss(margins: np.ndarray) -> float:
    return (np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)).sum()
