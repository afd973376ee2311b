"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Their accuracies are estimated from vote pattern
counts; n functions produce at most 3 ** n patterns. The posterior labels are then used to train a
logistic regression on hashed features, which scores all documents without a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillhouse.llm.arrays import mix64, sizes_to_offsets, find_runs
from tillhouse.llm.frames import num_parts_for_size, to_utf8_bytes
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    slice_batches,
    with_computed_columns,
)
from tillhouse.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    TextFeatures,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
    logistic,
)

_NUM_FEATURES = 1 << 16
_PLACE_VALUES = 3 ** np.arange(len(LABELLING_FUNCTIONS))
_ROWS_PER_BAG = 1250
_GRADIENT_STEPS = 200

# Short texts carry little signal, so scores are smoothed toward the corpus prior, weighted as this many words.
_PRIOR_WORDS = 10


class QualityModel(NamedTuple):
    """The label model, plus the weights and intercept of the logistic regression trained on its labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float


def classify_quality(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score`, the probability that a text is high quality, and `kept` (score >= `threshold`).

    If `model` is omitted, one is fitted on `documents`. Null texts and texts without words score 0.
    The score depends only on the text, so duplicate texts get the same score regardless of other columns.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        model or fit_quality_model(documents)
    )
    scored = with_computed_columns(
        documents,
        partial(_score, model=broadcast_model),
        "quality_score double",
        to_utf8_bytes(),
    )
    return scored.withColumn("kept", col("quality_score") >= threshold)


def fit_quality_model(
    documents: DataFrame,
    training_rows: int = 10_000,
    penalty: float = 1e-5,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a random sample of about `training_rows`.

    Rows are sampled by a hash of `doc_id` and `text`, deduplicated, and partitioned into bags. One model
    is fitted per bag with the L2 `penalty`, and the weights are averaged. Texts without words are
    excluded from both fits.
    """
    partial_counts = map_batches(
        documents.select(to_utf8_bytes().alias("text")),
        _count_vote_patterns,
        "pattern long, count long",
    )
    patterns = (
        partial_counts.groupBy("pattern")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("pattern")
    )
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(
        patterns["pattern"].to_numpy()[:, None] // _PLACE_VALUES % 3, counts
    )

    num_docs = max(int(counts.sum()), 1)
    hashed = documents.select(
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        to_utf8_bytes().alias("text"),
    )
    sample = hashed.filter(pmod("draw", lit(num_docs)) < training_rows).distinct()
    schema = "draw long, good double, features array<int>, shares array<float>"
    examples = map_batches(
        sample, partial(_build_training_examples, labels=label_model), schema
    )
    bags = examples.selectExpr(
        "*",
        f"pmod(hash(draw), {num_parts_for_size(min(num_docs, training_rows), _ROWS_PER_BAG)}) AS bag",
    )
    bag_weights = map_groups(
        bags, ["bag"], partial(_fit_bag, penalty=penalty), "weights array<double>"
    ).toArrow()
    weights = (
        np.stack(bag_weights["weights"].to_numpy()).mean(axis=0)
        if len(bag_weights)
        else np.zeros(_NUM_FEATURES + 1)
    )
    return QualityModel(label_model, weights[:-1], float(weights[-1]))


def _hashed_features(text_features: TextFeatures) -> list[np.ndarray]:
    """Return three hashed features per word: the word, its shape and length, and its shape bigram with the previous word."""
    words = text_features.words
    char_classes = (
        text_features.first_kind.astype(np.uint64) << 6
        | text_features.second_last_kind << 3
        | text_features.last_kind
    )
    shapes = (
        char_classes << 2
        | text_features.is_stutter.view(np.uint8) << 1
        | text_features.in_repeat
    )
    lengths = np.minimum(words.ends - words.starts, 15).view(np.uint64)
    prev_shapes = np.roll(shapes + 1, 1)
    prev_shapes[words.first[:-1][words.counts > 0]] = 0
    features = (
        words.hashes,
        mix64(shapes << 4 | lengths),
        mix64((shapes + 1) << 16 | prev_shapes),
    )
    return [feature.view(np.int64) & (_NUM_FEATURES - 1) for feature in features]


def _count_vote_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        text_features = TextFeatures(batch["text"].to_pylist())
        yield np.unique(
            apply_labelling_functions(text_features)[text_features.words.counts > 0]
            @ _PLACE_VALUES,
            return_counts=True,
        )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], labels: LabelModel
) -> Iterator[Columns]:
    """Yield each text's posterior label, distinct feature indices, and feature counts divided by word count."""
    for batch in slice_batches(batches):
        text_features = TextFeatures(batch["text"].to_pylist())
        words, has_words = text_features.words, text_features.words.counts > 0
        flat_indices = np.sort(
            np.concatenate(
                [
                    words.owners * _NUM_FEATURES + feature
                    for feature in _hashed_features(text_features)
                ]
            )
        )
        run_starts, occurrences = find_runs(flat_indices)
        doc_indices, features = np.divmod(flat_indices[run_starts], _NUM_FEATURES)
        offsets = sizes_to_offsets(find_runs(doc_indices)[1])
        list_columns = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (features, occurrences / words.counts[doc_indices])
        )
        yield batch["draw"].filter(has_words), labels.posterior(
            apply_labelling_functions(text_features)
        )[has_words], *list_columns


def _fit_bag(examples: pa.Table, penalty: float) -> Columns:
    """Fit a logistic regression on soft labels using Nesterov accelerated gradient descent.

    The last weight is the intercept. Each text's feature values sum to 3, which limits the curvature
    of the loss enough that a step size of 1 is safe.
    """
    (bag,) = examples.sort_by("draw").combine_chunks().to_batches()
    features = bag["features"].flatten().to_numpy().astype(np.intp)
    values = bag["shares"].flatten().to_numpy()
    soft_labels = bag["good"].to_numpy()
    sizes = bag["features"].value_lengths().to_numpy()
    starts = sizes_to_offsets(sizes)[:-1]
    weights = lookahead = np.zeros(_NUM_FEATURES + 1)
    for step in range(_GRADIENT_STEPS):
        errors = (
            logistic(
                np.add.reduceat(lookahead.take(features) * values, starts)
                + lookahead[-1]
            )
            - soft_labels
        ) / len(soft_labels)
        gradient = (
            np.bincount(features, np.repeat(errors, sizes) * values, _NUM_FEATURES)
            + penalty * lookahead[:-1]
        )
        prev_weights = weights
        weights = lookahead - np.append(gradient, errors.sum())
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return ([weights],)


def _score(texts: list[bytes], model: Broadcast) -> Columns:
    text_features = TextFeatures(texts)
    classifier = model.value
    margins = text_features.share_of_words(
        sum(classifier.weights[feature] for feature in _hashed_features(text_features))
    )
    word_counts = text_features.words.counts
    prior_logit = np.log(classifier.labels.prior / (1 - classifier.labels.prior))
    smoothed_logits = (
        word_counts * (margins + classifier.intercept) + _PRIOR_WORDS * prior_logit
    ) / (word_counts + _PRIOR_WORDS)
    return (np.where(word_counts > 0, logistic(smoothed_logits), 0.0),)
