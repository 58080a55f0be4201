"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression uses content features (words and characters). The other uses only crawl metadata: source,
size, layout and compression ratio. In each round, both models score every unlabelled document and each is retrained
with the other's high-confidence pseudo-labels. The models are then calibrated on held-out labels and blended into a
single score.

Features are computed once for the whole corpus. Models are fitted on samples of configurable size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    greatest,
    lit,
    posexplode,
    xxhash64,
)

from obsmart.llm.arrays import RaggedArray, WordSpans, mix64
from obsmart.llm.documents import uniform, text_or_empty
from obsmart.llm.labels import quality_labels
from obsmart.llm.runtime import map_slices, workspace
from obsmart.sources.scratch import Scratch, materialize

VIEWS = ("content", "metadata")

_WORD_BINS, _FACT_BINS = 256, 256
_FEATURE_DIMS = {"content": _WORD_BINS + 256 + 1, "metadata": _FACT_BINS}
_PENALTY = {"content": 0.01, "metadata": 1.0}
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample sizes and thresholds for co-training.

    At most ``max_labelled`` labelled documents are sampled, and a ``held_out`` fraction is reserved for calibration.
    In each of the ``rounds``, the per-view pseudo-label budget grows by ``pseudo_labels``. Pseudo-labels are sampled
    from predictions with a class probability of at least ``confidence``, matching the class balance of the labels.
    """

    max_labelled: int = 10_000
    held_out: float = 0.25
    rounds: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.9


def _content_features(texts: RaggedArray, word_hashes: RaggedArray) -> np.ndarray:
    """Return the square roots of hashed-word and byte frequencies, plus length-normalized lexical diversity."""
    word_counts = RaggedArray(
        word_hashes.values.view(np.int64) & (_WORD_BINS - 1), word_hashes.offsets
    ).histograms(_WORD_BINS)
    expected_bins_if_unique = _WORD_BINS * (
        1 - (1 - 1 / _WORD_BINS) ** word_hashes.lengths
    )
    diversity = np.count_nonzero(word_counts, axis=1) / np.maximum(
        expected_bins_if_unique, 1
    )
    histograms = word_counts, texts.histograms(256)
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in histograms
    ]
    return np.column_stack([*map(np.sqrt, frequencies), np.minimum(diversity, 1)])


def _metadata_features(
    texts: RaggedArray, n_words: np.ndarray, field_hashes: np.ndarray
) -> np.ndarray:
    """Return hashed indicator features for the metadata fields and log-binned size, layout and compression ratio."""
    n_bytes = texts.lengths + 1
    n_lines = (
        np.diff(
            np.searchsorted(np.flatnonzero(texts.values == ord("\n")), texts.offsets)
        )
        + 1
    )
    codec = pa.Codec("lz4_raw")
    lz4_bytes = (
        np.array([codec.compress(texts[row]).size for row in range(len(texts))]) + 1
    )
    log_stats = np.log2(
        [
            n_bytes,
            n_lines,
            n_bytes / n_lines,
            n_bytes / (n_words + 1),
            n_bytes / lz4_bytes,
        ]
    ).T * [1, 1, 1, 8, 4]
    stat_hashes = mix64(
        (np.floor(log_stats).astype(np.int64) * 8 + np.arange(log_stats.shape[1])).view(
            np.uint64
        )
    )
    indicators = np.zeros((len(texts), _FACT_BINS))
    np.put_along_axis(
        indicators,
        np.hstack([field_hashes, stat_hashes.view(np.int64)]) & (_FACT_BINS - 1),
        1,
        axis=1,
    )
    return indicators


def _extract_batch_features(batch: pa.RecordBatch) -> list:
    texts = RaggedArray.of_bytes(batch["text"])
    word_hashes = WordSpans.of(texts).hashes()
    field_hashes = batch["fields"].flatten().to_numpy().reshape(len(batch), -1)
    views = _content_features(texts, word_hashes), _metadata_features(
        texts, word_hashes.lengths, field_hashes
    )
    packed = [
        [row.tobytes() for row in np.rint(view * 255).astype(np.uint8)]
        for view in views
    ]
    return [batch["doc_id"], batch["draw"], *packed]


def extract_features(
    documents: DataFrame, metadata: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize both feature views (one byte per feature) and a deterministic random ``draw`` for each document."""
    fields = (
        array(*[xxhash64(lit(name), name) for name in metadata])
        .cast("array<bigint>")
        .alias("fields")
    )
    draw = uniform("doc_id", text_or_empty()).alias("draw")
    inputs = documents.select("doc_id", draw, fields, text_or_empty().alias("text"))
    return materialize(
        map_slices(
            inputs,
            _extract_batch_features,
            "doc_id bigint, draw double, content binary, metadata binary",
        )
    )


def _design_matrix(examples: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Return a view's feature matrix with a trailing column of ones for the intercept."""
    column = (
        examples[view].combine_chunks()
        if isinstance(examples, pa.Table)
        else examples[view]
    )
    features = RaggedArray.of_bytes(column).values.reshape(
        len(examples), _FEATURE_DIMS[view]
    )
    return np.pad(features, ((0, 0), (0, 1)), constant_values=255) / 255


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    design: np.ndarray,
    is_good: np.ndarray,
    penalty: float,
    prior: Sequence[float] = (0,),
) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps, with L2 regularization towards ``prior``."""
    weights = prior = np.broadcast_to(prior, design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        margins = np.where(is_good, 1, -1) * (design @ candidate)
        return (
            np.logaddexp(0, -margins).sum()
            + penalty / 2 * np.square(candidate - prior).sum()
        )

    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        gradient = design.T @ (predicted - is_good) + penalty * (weights - prior)
        scaled = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-3:
            break
        weights = min((weights - step / 2**halvings for halvings in range(6)), key=loss)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Calibrated ``weights`` per view, and the ``blend`` coefficients and intercept that combine their logits."""

    weights: Mapping[str, np.ndarray]
    blend: np.ndarray

    @classmethod
    def fit(
        cls, train_sets: Mapping[str, pa.Table], held_out: pa.Table
    ) -> QualityModel:
        """Fit each view on its training set, then fit Platt scaling and the blend on the held-out set."""
        y_true = held_out["is_good"].to_numpy()
        ones = np.ones(len(held_out))
        weights = {}
        for view, examples in train_sets.items():
            coefs = fit_logistic(
                _design_matrix(examples, view),
                examples["is_good"].to_numpy(),
                _PENALTY[view],
            )
            slope, bias = fit_logistic(
                np.column_stack([_design_matrix(held_out, view) @ coefs, ones]),
                y_true,
                1.0,
                (1.0, 0.0),
            )
            weights[view] = np.append(slope * coefs[:-1], slope * coefs[-1] + bias)
        view_logits = np.column_stack(
            [*(_design_matrix(held_out, view) @ weights[view] for view in VIEWS), ones]
        )
        return cls(weights, fit_logistic(view_logits, y_true, 1.0, (0.5, 0.5, 0.0)))

    def _score_batch(self, batch: pa.RecordBatch) -> list:
        view_logits = [
            _design_matrix(batch, view) @ self.weights[view] for view in VIEWS
        ]
        blended_logits = self.blend[:-1] @ view_logits + self.blend[-1]
        return [
            *batch.columns,
            *(_sigmoid(logits).round(9) for logits in (*view_logits, blended_logits)),
        ]

    def score(self, features: DataFrame) -> DataFrame:
        """Add per-view probabilities of good quality and the blended ``score`` to ``extract_features`` output."""
        schema = f"{features.schema.toDDL()}, content_score double, metadata_score double, score double"
        return map_slices(features, self._score_batch, schema, "content")


def _sample_per_pool(df: DataFrame, sample_sizes: Mapping[int, int]) -> DataFrame:
    """Take the lowest-``draw`` rows of each ``pool`` up to its sample size, pre-filtering to limit the shuffle."""
    counts = dict(df.groupBy("pool").count().collect())

    def lookup_by_pool(values: Mapping[int, float]) -> Column:
        return create_map(*[lit(item) for pair in values.items() for item in pair])[
            col("pool")
        ]

    draw_thresholds = {
        pool: (2 * size + 20) / counts.get(pool, 1)
        for pool, size in sample_sizes.items()
    }
    row_number = F.row_number().over(Window.partitionBy("pool").orderBy("draw"))
    ranked = (
        df.filter(col("draw") < lookup_by_pool(draw_thresholds))
        .distinct()
        .withColumn("place", row_number)
    )
    return ranked.filter(col("place") <= lookup_by_pool(sample_sizes)).drop("place")


def _collect_examples(
    features: DataFrame, sample: DataFrame, join_key: str
) -> pa.Table:
    """Collect the features of a bounded sample to the driver in deterministic order."""
    joined = features.join(
        broadcast(sample.select(join_key, "pool", "is_good")), join_key
    )
    return (
        joined.select("draw", "pool", "is_good", *VIEWS)
        .distinct()
        .toArrow()
        .sort_by("draw")
    )


def _pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    class_sizes: Sequence[int],
    min_confidence: float,
    scratch: Scratch,
) -> pa.Table:
    """Sample confident predictions per view, up to ``class_sizes`` (bad, good). ``pool`` // 2 is the view index."""
    view_scores = posexplode(array(*[f"{view}_score" for view in VIEWS])).alias(
        "view", "opinion"
    )
    is_good = col("opinion") > 0.5
    confident = (
        model.score(unlabelled)
        .select("draw", view_scores)
        .filter(greatest("opinion", 1 - col("opinion")) >= min_confidence)
        .select(
            "draw",
            is_good.alias("is_good"),
            (2 * col("view") + is_good.cast("int")).alias("pool"),
        )
    )
    return _collect_examples(
        unlabelled,
        _sample_per_pool(
            scratch.table(confident), dict(enumerate([*class_sizes] * len(VIEWS)))
        ),
        "draw",
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    schedule: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train both views on the labels (see ``quality_labels``) and on each other's pseudo-labels."""
    with workspace(features.sparkSession) as scratch:
        valid_labels = scratch.table(quality_labels(labels))
        matched_labels = valid_labels.join(
            features.select("doc_id"), "doc_id", "left_semi"
        )
        pooled = matched_labels.withColumns({"pool": lit(0), "draw": uniform("doc_id")})
        labelled = _collect_examples(
            features, _sample_per_pool(pooled, {0: schedule.max_labelled}), "doc_id"
        )
        n_held_out = int(len(labelled) * schedule.held_out)
        fit = partial(QualityModel.fit, held_out=labelled[:n_held_out])
        train_set = labelled[n_held_out:]
        model = fit(dict.fromkeys(VIEWS, train_set))

        unlabelled = scratch.table(features.join(valid_labels, "doc_id", "left_anti"))
        good_rate = (labelled["is_good"].to_numpy().sum() + 1) / (len(labelled) + 2)
        for round_idx in range(schedule.rounds):
            class_sizes = [
                round((round_idx + 1) * schedule.pseudo_labels * rate)
                for rate in (1 - good_rate, good_rate)
            ]
            pseudo_labels = _pseudo_labels(
                unlabelled, model, class_sizes, schedule.confidence, scratch
            )
            cross_view_labels = [
                pseudo_labels.filter(pseudo_labels["pool"].to_numpy() // 2 != i)
                for i in range(len(VIEWS))
            ]
            augmented_sets = [
                pa.concat_tables([train_set, rows], promote_options="default")
                for rows in cross_view_labels
            ]
            model = fit(dict(zip(VIEWS, augmented_sets)))
    return model


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    schedule: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Co-train a quality model on the corpus and score every document.

    Returns ``doc_id``, ``score``, ``kept``, ``content_score`` and ``metadata_score`` for each input row. ``min_score``
    is inclusive. Features use the full text, null text is treated as empty, and null is a regular metadata value.
    Duplicate rows get the same score and count once in training; rows with a null id are unlabelled. If there are no
    labels, every score is 0.5. Other columns are ignored, and empty input produces empty output.
    """
    features = extract_features(documents, metadata)
    scored = co_train(features, labels, schedule).score(features)
    is_kept = (col("score") >= min_score).alias("kept")
    return scored.select("doc_id", "score", is_kept, "content_score", "metadata_score")
