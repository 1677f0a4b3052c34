"""Hierarchical empirical Bayes classification that combines document scores with host and path priors.

Host defect rates vary around the corpus rate, and path rates vary around their host's rate. The variance at each
level is estimated over the whole corpus with a nested ANOVA, using the classifier's probabilities as soft counts.
A path's rate combines its own counts with a prior from the host's other paths, which is in turn shrunk toward the
corpus rate. Sites with few documents stay close to that rate, and each document is left out of its own site's counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
)

from modelmill.execution import lookup_table, materialize
from modelmill.llm.documents import unused_column_name
from modelmill.llm.quality.model import DocumentModel

MIN_PRIOR_DOCUMENTS = 1.0
MAX_PRIOR_DOCUMENTS = 1e9
MIN_RATE = 1e-9


@dataclass(frozen=True)
class Prior:
    """The corpus-wide rate of a defect and the host and path prior strengths, as document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def classify_documents(
    docs: DataFrame,
    model: DocumentModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, ``keep`` and four metrics per defect for each row.

    The metrics are ``<defect>_evidence`` (the text's log likelihood ratio), ``_host_rate`` (the prior from the host's
    other paths), ``_path_rate`` (that prior updated with the path's other documents) and ``_probability`` (the
    posterior). ``keep`` is true unless a posterior exceeds ``threshold``.

    Null text is treated as empty, and long text is not truncated. A null host or path is a regular grouping key.
    Duplicate rows and rows with a null id are each counted and classified. Other columns are ignored, and empty
    input produces an empty result.
    """
    scored = docs.select(
        "doc_id",
        _site_key(host, path).alias("site"),
        model.log_odds("text").alias("log_odds"),
    )
    with_stats, result_columns = _classify_with_site_priors(
        materialize(scored), "site", "log_odds", model, threshold
    )
    return with_stats.select(
        "doc_id",
        "site.*",
        *(value.alias(name) for name, value in result_columns.items()),
    )


def drop_rejected(
    docs: DataFrame,
    model: DocumentModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`classify_documents` keeps, unchanged. Text is read twice rather than materialized."""
    site_col = unused_column_name(docs, "site")
    log_odds_col = unused_column_name(docs, "log_odds")
    scored = docs.withColumns(
        {site_col: _site_key(host, path), log_odds_col: model.log_odds("text")}
    )
    with_stats, result_columns = _classify_with_site_priors(
        scored, site_col, log_odds_col, model, threshold
    )
    return with_stats.filter(result_columns["keep"]).drop(
        *set(with_stats.columns) - set(docs.columns)
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its first directory. Both are null if the URL is null or malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _site_key(host: Column | str, path: Column | str) -> Column:
    """Combine the host and path into a null-safe join key."""
    return struct(host, path).cast("struct<host: string, path: string>")


def _classify_with_site_priors(
    scored: DataFrame,
    site_col: str,
    log_odds_col: str,
    model: DocumentModel,
    threshold: float,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``scored`` joined with site statistics, and the result column expressions derived from them."""
    indices = range(len(model.detectors))
    probs = [_logistic(col(log_odds_col)[i]) for i in indices]
    paths = materialize(
        scored.groupBy(col(site_col).alias("site")).agg(
            count("*").cast("double").alias("n"),
            *(F.sum(probs[i]).alias(f"sum{i}") for i in indices),
            *(F.sum(probs[i] ** 2).alias(f"squares{i}") for i in indices),
        )
    ).withColumn("host", struct("site.host"))
    hosts = lookup_table(
        paths.groupBy("host").agg(
            *map(
                expr,
                ["sum(n) AS host_n", "count(*) AS n_paths", "sum(n * n) AS path_sizes"],
            ),
            *(expr(f"sum(sum{i}) AS host_sum{i}") for i in indices),
            *(expr(f"sum(squares{i}) AS host_squares{i}") for i in indices),
            *(expr(f"sum(sum{i} * sum{i} / n) AS path_squares{i}") for i in indices),
        )
    )
    stats_col = unused_column_name(scored, "site_record")
    fields = [
        "n",
        "host_n",
        *(f"{name}{i}" for name in ("sum", "host_sum") for i in indices),
    ]
    site_stats = paths.join(hosts, "host").select(
        col("site").alias(site_col), struct(*fields).alias(stats_col)
    )

    columns = {}
    should_keep = lit(True)
    stats = col(stats_col)
    for i, prior, (name, detector) in zip(
        indices, _estimate_priors(hosts, len(indices)), model.detectors.items()
    ):
        host_weight = prior.host_strength + stats.host_n - stats.n
        other_paths_sum = stats[f"host_sum{i}"] - stats[f"sum{i}"]
        host_rate = (prior.host_strength * prior.rate + other_paths_sum) / host_weight
        # Reduce the prior strength to account for uncertainty in the host rate.
        strength = 1 / (1 / prior.path_strength + 1 / host_weight)
        path_rate = (strength * host_rate + stats[f"sum{i}"] - probs[i]) / (
            strength + stats.n - 1
        )
        clipped_rate = least(greatest(path_rate, lit(MIN_RATE)), lit(1 - MIN_RATE))
        evidence = col(log_odds_col)[i] - float(detector.base_log_odds)
        posterior = _logistic(evidence + log(clipped_rate / (1 - clipped_rate)))
        should_keep &= posterior <= threshold
        metrics = {
            "evidence": evidence,
            "host_rate": host_rate,
            "path_rate": path_rate,
            "probability": posterior,
        }
        columns |= {f"{name}_{metric}": value for metric, value in metrics.items()}
    return scored.join(lookup_table(site_stats), site_col, "left"), {
        "keep": should_keep,
        **columns,
    }


def _estimate_priors(hosts: DataFrame, n_defects: int) -> list[Prior]:
    design_sql = """sum(host_n) AS n, sum(n_paths) AS n_paths, count(*) AS n_hosts, sum(path_sizes) AS path_sizes,
        sum(path_sizes / host_n) AS path_shares, sum(host_n * host_n) AS host_sizes"""
    agg_exprs = [
        f"""struct({design_sql}, sum(host_sum{i}) AS total, sum(host_squares{i}) AS squares,
        sum(path_squares{i}) AS path_squares, sum(host_sum{i} * host_sum{i} / host_n) AS host_squares)"""
        for i in range(n_defects)
    ]
    return [_estimate_prior(sums) for sums in hosts.selectExpr(*agg_exprs).first()]


def _estimate_prior(sums: Row) -> Prior:
    """Estimate a prior from the variance components of an unbalanced nested design.

    Uses the method of moments (Searle, Casella and McCulloch 1992).
    """
    if not sums.n:
        return Prior(0.0, MAX_PRIOR_DOCUMENTS, MAX_PRIOR_DOCUMENTS)

    def variance(excess: float, weight: float) -> float:
        return max(excess, 0.0) / weight if weight > 1e-9 * sums.n else 0.0

    def prior_strength(between_variance: float) -> float:
        pseudo_count = (
            rate * (1 - rate) / between_variance - 1
            if between_variance
            else MAX_PRIOR_DOCUMENTS
        )
        return min(max(pseudo_count, MIN_PRIOR_DOCUMENTS), MAX_PRIOR_DOCUMENTS)

    rate = sums.total / sums.n
    # If no path has more than one document, attribute all variance to the document level.
    within = (
        variance(sums.squares - sums.path_squares, sums.n - sums.n_paths)
        if sums.n > sums.n_paths
        else 0.25
    )
    between_paths = variance(
        sums.path_squares - sums.host_squares - (sums.n_paths - sums.n_hosts) * within,
        sums.n - sums.path_shares,
    )
    sampling_noise = (sums.n_hosts - 1) * within + (
        sums.path_shares - sums.path_sizes / sums.n
    ) * between_paths
    between_hosts = variance(
        sums.host_squares - sums.total * rate - sampling_noise,
        sums.n - sums.host_sizes / sums.n,
    )
    return Prior(rate, prior_strength(between_hosts), prior_strength(between_paths))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
