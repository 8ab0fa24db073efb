"""Rank documents by quality with a Bradley-Terry model, and reject the lowest quantile.

A document's *strength* is a linear function of its text features. The probability that one document
is preferred to another is modelled as the logistic function of the difference between their strengths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expm1,
    floor,
    greatest,
    last,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from shoalmark.llm.selection import filter_by_decisions
from shoalmark.llm.text_features import FEATURES, extract_text_features
from shoalmark.operators.quantiles import compute_exact_quantiles
from shoalmark.sources import materialize

# The rejection rate is selected from a histogram of all strengths. The first and last bins are unbounded.
BIN_WIDTH = 1 / 256
MAX_BIN_INDEX = 16_384

PAIR_SIDES = ("winner", "loser")


@dataclass(frozen=True)
class RankingConfig:
    """Settings for training the ranking model and choosing the rejection threshold.

    Training uses a deterministic sample of at most ``most_pairs`` preference pairs, with a ridge ``penalty``
    on the scaled weights. The lowest ``reject_share`` of the corpus is rejected; by default, the fraction
    that best matches the labels. A document exactly at the threshold scores ``cut_score``.
    """

    most_pairs: int = 10_000
    penalty: float = 1.0
    reject_share: float | None = None
    cut_score: float = 0.3


def score_quality(
    documents: DataFrame, labels: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``strength``, a ``score`` from 0 to 1, and an ``accepted`` flag.

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of documents. Null and conflicting labels are ignored,
    and duplicates count once. If either class is missing, no model can be trained and every document is accepted.
    Scores depend only on the text, so identical texts always fall on the same side of the threshold. Null and
    empty texts are scored like any other.
    """
    features = materialize(extract_text_features(documents))
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    labelled = materialize(
        features.join(
            mean_labels.filter(col("quality").isin(0, 1)), "doc_id"
        ).distinct()
    )
    weights = fit_preference_weights(labelled, build_preference_pairs(labelled), config)
    strength = _linear_score(weights).alias("strength")
    corpus = materialize(features.select("doc_id", strength))
    labelled = labelled.select("quality", strength)
    threshold, reject_rate = 0.0, config.reject_share
    if any(weights):
        threshold = _compute_score_quantile(
            corpus,
            (
                _find_optimal_reject_rate(corpus, labelled, config.cut_score)
                if reject_rate is None
                else reject_rate
            ),
        )

    # Logistic function, shifted so that a strength at the threshold maps exactly to cut_score.
    score = config.cut_score / (
        1 + (1 - config.cut_score) * expm1(threshold - col("strength"))
    )
    scored = corpus.withColumn("score", least(score, lit(1.0)))
    return scored.withColumn("accepted", col("score") >= config.cut_score)


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the rows accepted by ``score_quality``, preserving all input columns."""
    return filter_by_decisions(
        documents, score_quality(documents, labels, config), "accepted"
    )


def build_preference_pairs(labelled: DataFrame, group_size: int = 1000) -> DataFrame:
    """Pair positive and negative examples as (``winner_id``, ``loser_id``), about one pair per labelled document.

    Documents are bucketed and ordered by hash, and each is paired with the closest preceding document
    in its bucket that has the opposite label.
    """
    n_groups = max(1, labelled.count() // group_size)
    group_window = Window.partitionBy("group").orderBy(
        xxhash64("doc_id", lit(1)), "doc_id"
    )
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)

    def get_last_doc_id(quality: int) -> Column:
        return last(
            when(col("quality") == quality, col("doc_id")), ignorenulls=True
        ).over(running_window)

    grouped = labelled.withColumn("group", pmod(xxhash64("doc_id"), lit(n_groups)))
    return grouped.select(
        get_last_doc_id(1).alias("winner_id"), get_last_doc_id(0).alias("loser_id")
    ).dropna()


def fit_preference_weights(
    features: DataFrame, pairs: DataFrame, config: RankingConfig = RankingConfig()
) -> list[float]:
    """Fit feature weights that minimise the pairwise logistic loss. The pairs may also come from human raters."""
    side_features = [
        features.select(col("doc_id").alias(f"{side}_id"), col("features").alias(side))
        for side in PAIR_SIDES
    ]
    sample = (
        pairs.orderBy(xxhash64("winner_id", "loser_id"), "winner_id", "loser_id")
        .limit(config.most_pairs)
        .join(side_features[0], "winner_id")
        .join(side_features[1], "loser_id")
        .select(
            "winner_id",
            "loser_id",
            zip_with(*PAIR_SIDES, lambda winner, loser: winner - loser).alias(
                "difference"
            ),
        )
        .toArrow()
        .sort_by([("winner_id", "ascending"), ("loser_id", "ascending")])
    )
    if not len(sample):
        return [0.0] * len(FEATURES)
    differences = (
        sample["difference"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    # The minimum scale prevents a near-constant feature from getting a very large weight.
    scales = np.maximum(np.sqrt((differences**2).mean(axis=0)), 0.25)
    return (_minimise_loss(differences / scales, config.penalty) / scales).tolist()


def _minimise_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Run Newton's method with step halving, which converges because the regularised loss is strictly convex."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        neg_gradient = differences.T @ error_probs - penalty * weights
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, neg_gradient)
        current_loss = compute_loss(weights)
        if step @ neg_gradient <= 1e-10 * (1 + current_loss):
            return weights
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step


def _linear_score(weights: Sequence[float]) -> Column:
    return sum(
        (col("features")[index] * weight for index, weight in enumerate(weights)),
        lit(0.0),
    )


def _find_optimal_reject_rate(
    corpus: DataFrame, labelled: DataFrame, score_threshold: float
) -> float:
    """Return the corpus quantile level that minimises the misclassification cost on the labelled documents.

    Rejecting a good document costs ``1 - score_threshold``, and accepting a bad one costs ``score_threshold``.
    """
    bin_index = greatest(
        lit(-MAX_BIN_INDEX),
        least(lit(MAX_BIN_INDEX), floor(col("strength") / BIN_WIDTH)),
    )
    histogram = (
        corpus.unionByName(labelled, allowMissingColumns=True)
        .groupBy(bin_index.alias("bin"))
        .agg(
            *(count_if(col("quality").eqNullSafe(quality)) for quality in (None, 0, 1))
        )
    )
    bins, doc_counts, bad_counts, good_counts = np.array(sorted(histogram.collect())).T
    rejected, bad_rejected, good_rejected = (
        np.cumsum(counts) - counts for counts in (doc_counts, bad_counts, good_counts)
    )
    costs = (1 - score_threshold) * good_rejected - score_threshold * bad_rejected
    # Break ties by the widest gap between strengths, which gives the most robust threshold.
    best_index = np.where(
        costs <= costs.min() + 1e-6, np.diff(bins, prepend=bins[0]), -1
    ).argmax()
    return (
        float((rejected[best_index] - 0.5) / (doc_counts.sum() - 1))
        if best_index
        else 0.0
    )


def _compute_score_quantile(corpus: DataFrame, level: float) -> float:
    single_group = corpus.withColumn("group", col("doc_id").isNotNull())
    return compute_exact_quantiles(
        single_group, ["group"], "strength", {"cut": level}
    ).first()["cut"]
