"""Document quality scoring that combines a text classifier with empirical Bayes site priors.

The classifier produces log-odds evidence for each text. That evidence updates a hierarchical
Beta prior: a path's rate of good documents is shrunk towards its host's rate, and the host's
towards the corpus rate. The shrinkage strength at each level is estimated from the between-group
variance. A site with few documents therefore stays near the global rate, while a large site can
move a borderline document across the threshold in either direction.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    xxhash64,
)

from riskloom.llm.documents import row_key
from riskloom.llm.findings import join_findings
from riskloom.llm.tasks import map_text_column, get_column_type
from riskloom.llm.text_classifier import FEATURE_COUNT, TextClassifier, extract_features
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

_STAT_COLUMNS = ("count", "good", "squares")
# Bounds on the prior concentration, expressed as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 10_000.0
# Group weights saturate at about this size, so one huge group cannot dominate the estimate.
_FULL_WEIGHT_COUNT = 20


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A document is kept if its score is at least ``threshold``.

    The classifier is trained on at most ``training_rows`` labelled documents, sampled by a hash
    of their id. Site statistics are always computed over all documents.
    """

    threshold: float = 0.5
    training_rows: int = 20_000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Score every row, training on ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1.

    The result contains the classifier-only ``text_score``, the posterior ``host_rate`` and
    ``path_rate``, the ``quality_score`` that combines text and path, and a ``keep`` flag. A
    document contributes its label to its site's rates, or its text score if it is unlabelled.
    The rates are leave-one-out: each document is excluded from the rates used to score it.

    A null text, host or path is treated as empty. Blank texts are never kept. Very long texts are
    scored without truncation, using a few times their size in memory. Null labels are ignored and
    conflicting labels are averaged; with no labels, all scores are 0.5. The threshold is
    inclusive. Every row is scored and counted, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces empty output.
    """
    scores = _compute_scores(docs, labels, host, path, rules)
    return scores.select("row.doc_id", *scores.drop("row").columns)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``keep``, with all their columns."""
    rejected = (
        _compute_scores(docs, labels, host, path, rules)
        .where(~col("keep"))
        .select("row")
    )
    return join_findings(docs, row_key(host, path), materialized(rejected), "anti")


def _compute_scores(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, rules: QualityRules
) -> DataFrame:
    doc_id = col("doc_id").try_cast(get_column_type(docs, "doc_id")).alias("doc_id")
    valid_labels = labels.select(doc_id, col("quality").cast("double")).where(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    classifier = _fit_classifier(docs, valid_labels, rules.training_rows)

    texts = docs.select(
        row_key(host, path).alias("row"),
        coalesce(host.cast("string"), lit("")).alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
        col("text").cast("binary"),
    )
    classified = map_text_column(
        texts, "text", partial(_read, classifier), "evidence double, blank boolean"
    )
    text_score = _sigmoid(col("evidence") + classifier.base_log_odds)
    observations = materialized(
        lookup_join(
            classified.withColumn("doc_id", col("row.doc_id")), valid_labels, "doc_id"
        )
        .withColumn("own", coalesce("label", text_score))
        .drop("doc_id", "label")
    )
    with_rates = _with_site_rates(observations)
    score = _sigmoid(col("evidence") + _logit(col("path_rate")))
    return with_rates.select(
        "row",
        "host",
        "path",
        text_score.alias("text_score"),
        "host_rate",
        "path_rate",
        score.alias("quality_score"),
        ((score >= rules.threshold) & ~col("blank")).alias("keep"),
    )


def _fit_classifier(
    docs: DataFrame, labels: DataFrame, training_rows: int
) -> TextClassifier:
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        training_rows
    )
    texts = docs.select("doc_id", col("text").cast("binary")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        map_text_column(texts, "text", _serialize_features, "features binary")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_rows = (
        np.frombuffer(packed.as_buffer(), np.float16) for packed in examples["features"]
    )
    features = np.fromiter(
        feature_rows, np.dtype((np.float32, FEATURE_COUNT)), len(examples)
    )
    return TextClassifier.fit(features, examples["label"].to_numpy())


def _serialize_features(texts: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [row.astype(np.float16).tobytes() for row in extract_features(texts)],
            pa.binary(),
        )
    ]


def _read(classifier: TextClassifier, texts: pa.Array) -> list[pa.Array]:
    is_blank = [not text or text.isspace() for text in texts.to_pylist()]
    return [pa.array(classifier.evidence(texts)), pa.array(is_blank, pa.bool_())]


def _with_site_rates(df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior rates of each row's host and path."""
    path_stats = materialized(
        df.groupBy("host", "path").agg(
            F.count("*").alias("count"),
            F.sum("own").alias("good"),
            F.sum(col("own") ** 2).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in _STAT_COLUMNS)
    )
    total_good, total_count = path_stats.agg(F.sum("good"), F.sum("count")).first()
    corpus_rate = lit(((total_good or 0) + 1) / ((total_count or 0) + 2))

    host_concentration = _estimate_prior_concentration(host_stats, corpus_rate)
    host_posteriors = host_stats.select(
        "host",
        (col("good") + host_concentration * corpus_rate).alias("host_good"),
        (col("count") + host_concentration).alias("host_count"),
    )
    site_stats = lookup_join(path_stats, host_posteriors, "host")
    path_concentration = _estimate_prior_concentration(
        site_stats, col("host_good") / col("host_count")
    )

    host_rate = (col("host_good") - col("own")) / (col("host_count") - 1)
    path_good = col("good") - col("own") + path_concentration * host_rate
    path_rate = path_good / (col("count") - 1 + path_concentration)
    return lookup_join(df, site_stats, ["host", "path"]).withColumns(
        {"host_rate": host_rate, "path_rate": path_rate}
    )


def _estimate_prior_concentration(group_stats: DataFrame, prior_mean: Column) -> float:
    """Estimate the concentration of a Beta prior around ``prior_mean`` by the method of moments.

    The covariance of two documents in the same group equals the variance of the true group rates.
    """
    count, good, squares = map(col, _STAT_COLUMNS)
    sum_sq_deviations = squares - 2 * good * prior_mean + count * prior_mean**2
    covariance = (
        ((good - count * prior_mean) ** 2 - sum_sq_deviations) / count / (count - 1)
    )
    weight = (count - 1) / (count + _FULL_WEIGHT_COUNT)
    between_variance, total_variance = (
        group_stats.where(count > 1)
        .agg(F.sum(weight * covariance), F.sum(weight * prior_mean * (1 - prior_mean)))
        .first()
    )
    if between_variance is None or between_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(total_variance / between_variance - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = lit(1e-12)
    return log(greatest(probability, epsilon)) - log(greatest(1 - probability, epsilon))
