"""Gradient-boosted trees that classify candidate spans as PII or non-PII, compiled to an SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lead, least, lit

from modelmill.execution import materialize, get_task_slots
from modelmill.functions.draws import DEFAULT_SEED, random_bits, uniform
from modelmill.llm.batches import whole_text
from modelmill.llm.pii.candidates import KINDS, find_candidates

MAX_EXAMPLES = 50_000
CALIBRATION_FRACTION = 0.3
CANDIDATES_PER_TASK = 50_000
N_TREES = 12
TREE_DEPTH = 6
STEP_SIZE = 0.3


@dataclass(frozen=True)
class SpanModel:
    """Classifier that accepts a candidate when its margin is at least the threshold for its kind.

    ``margin`` is an SQL expression over a candidate named ``span``. Both fields are plain values, so a model can be
    serialized to JSON and reused across runs.
    """

    margin: str
    thresholds: Mapping[str, float]

    @property
    def accepts(self) -> str:
        cases = " ".join(
            f"WHEN '{kind}' THEN {self.thresholds.get(kind, 0.0)!r}D" for kind in KINDS
        )
        return f"{self.margin} >= CASE span.kind {cases} END"


def fit_span_model(
    examples: DataFrame,
    min_probability: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> SpanModel:
    """Fit on at most ``max_examples`` rows of ``text`` and annotated ``spans``, sampled by a hash of the text.

    A candidate is labelled positive if it overlaps an annotated span of the same kind. A holdout set calibrates each
    kind's threshold to the margin at which a candidate's probability of being positive reaches ``min_probability``.
    """
    texts = examples.select(whole_text("text").alias("text"), "spans")
    texts = texts.orderBy(random_bits("pii sample", seed, "text"), "text").limit(
        max_examples
    )
    is_positive = expr(
        "exists(spans, it -> it.kind = span.kind AND it.start < span.end AND span.start < it.end)"
    )
    candidates = materialize(
        texts.repartition(get_task_slots(examples.sparkSession))
        .withColumn("span", explode(find_candidates(col("text"))))
        .filter("NOT span.certain")
        .select(
            "span",
            coalesce(is_positive, lit(False)).cast("double").alias("label"),
            (uniform("pii calibration", seed, "text") < CALIBRATION_FRACTION).alias(
                "is_held_out"
            ),
        )
    )
    # With few, low-cardinality features, most candidates are duplicates. Deduplicate and use counts as sample weights.
    distinct_rows = (
        candidates.filter("NOT is_held_out").groupBy("span.features", "label").count()
    )
    n_distinct = distinct_rows.count()
    if not n_distinct:
        raise ValueError("The examples hold nothing that a generator proposes")
    training_data = (
        distinct_rows.repartition(1 + n_distinct // CANDIDATES_PER_TASK)
        .sortWithinPartitions("features", "label")
        .withColumn("features", array_to_vector("features"))
    )
    classifier = GBTClassifier(
        maxIter=N_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=STEP_SIZE,
        weightCol="count",
        seed=seed,
    )
    model = classifier.fit(materialize(training_data))
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    margin = " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
    return SpanModel(
        margin, calibrate(candidates.filter("is_held_out"), margin, min_probability)
    )


def calibrate(
    candidates: DataFrame, margin: str, min_probability: float
) -> dict[str, float]:
    """Return, for each kind, the margin at which an isotonic regression of ``label`` reaches ``min_probability``.

    This is the cutoff that maximizes the sum of ``label - min_probability`` above it, so the regression does not
    need to be fitted. The threshold is placed midway between two observed margins.
    """
    window = Window.partitionBy("kind").orderBy(desc("margin"))
    thresholds = (
        candidates.groupBy("span.kind", expr(margin).alias("margin"))
        .agg(F.sum(col("label") - min_probability).alias("gain"))
        .withColumn("gain", F.sum("gain").over(window))
        .withColumn(
            "below",
            coalesce(lead("margin").over(window), least("margin", -col("margin"))),
        )
        .groupBy("kind")
        .agg(
            expr(
                "IF(max(gain) > 0, max_by((margin + below) / 2, struct(gain, -margin)), max(margin) + 1)"
            )
        )
    )
    return dict(thresholds.collect())


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib tree's debug string, where each ``If`` is followed by two subtrees, to nested SQL conditions."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"IF(span.features[{feature}] <= {threshold}D, {left}, {right})"
