"""Language identification using averaged subword embeddings and a linear softmax classifier.

The classifier follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Each word's character n-grams (lengths 1 to 4, including boundary markers) are hashed to embeddings,
and a text is represented by their mean. The model is trained with stochastic gradient descent on a
bounded sample, a fifth of which is held out to calibrate the probability used to accept or reject
a text.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tripclock.llm.execution import CachedBroadcast, checkpoint_and_free_shuffles
from tripclock.llm.words import (
    Words,
    map_texts,
    mix_hashes,
    segment_sums,
    to_struct_array,
)
from tripclock.operators.frames import create_small_frame
from tripclock.operators.joins import Lookup

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LONGEST_SUBWORD = 4
_CALIBRATION_INTERVAL = 5
_EXTRA_SAMPLES = 100
_SHARPNESS_GRID = np.geomspace(0.25, 16, 19)
_HALF_EVIDENCE_GRID = (0, 8, 32, 128, 512)


@dataclass(frozen=True)
class LanguageSettings:
    """Classifier settings. The first three limit the training sample of whole labelled texts.

    A text is rejected if its calibrated probability is below ``min_confidence``. Calibration
    assumes that a fraction ``label_noise`` of the labels is wrong, since mislabelled rows would
    otherwise lower the confidence of every prediction.
    """

    rows_per_language: int = 500
    max_rows: int = 50_000
    max_bytes: int = 32 << 20
    buckets: int = 1 << 18
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    label_noise: float = 0.02
    min_confidence: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained language classifier and its calibration parameters.

    ``embeddings`` has one column per bucket plus a trailing zero column for padding, and
    ``weights`` has one column per language. The logits of a text with ``n`` subwords are scaled by
    ``sharpness * n / (n + half_evidence)``, since a mean over few subwords is less reliable.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predicted_ids = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.languages:
            probs = _calibrated_probabilities(
                *self._logits(texts), self.sharpness, self.half_evidence
            )
            predicted_ids = np.where(
                has_letter, probs.argmax(axis=1), len(self.languages)
            )
            score = np.where(has_letter, probs.max(axis=1), 0.0)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            score=score,
            accepted=has_letter & (score >= self.threshold),
        )

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        padding_bucket = self.embeddings.shape[1] - 1
        buckets, offsets = _hash_subwords(words.strings(), padding_bucket)
        n_subwords = words.totals(
            segment_sums((buckets != padding_bucket).sum(axis=0), offsets)
        ).clip(min=1)
        embedding_sums = [
            words.totals(segment_sums(row[buckets].sum(axis=0), offsets))
            for row in self.embeddings
        ]
        return (np.array(embedding_sums) / n_subwords).T @ self.weights, n_subwords


def fit_language_classifier(
    labelled: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    label: str = "lang",
) -> LanguageClassifier:
    """Train a classifier on the distinct rows that have a label and at least one letter.

    Rows are sampled equally from each language by content hash, so the result does not depend on
    row order or partitioning. If no rows qualify, the classifier has no languages.
    """
    sample = _draw_sample(labelled, settings, text, label)
    languages = sorted({row.label for row in sample})
    if not languages:
        return LanguageClassifier([], np.zeros((0, 1)), np.zeros((0, 0)))

    rng = np.random.default_rng(settings.seed)
    train_set, calibration_set = [], []
    for language_id, language in enumerate(languages):
        texts = pa.array(
            [row.text for row in sample if row.label == language], pa.large_string()
        )
        for position, words in enumerate(pc.ascii_split_whitespace(texts), start=1):
            words = list(filter(None, words.values.to_numpy(zero_copy_only=False)))
            # Add a short passage from each text so training and calibration cover short inputs.
            start = rng.integers(len(words))
            passage = words[start : start + 2 ** rng.integers(5)]
            examples = [
                _Example.of(span, language_id, settings.buckets)
                for span in (words, passage)
            ]
            (train_set if position % _CALIBRATION_INTERVAL else calibration_set).extend(
                examples
            )

    embeddings, weights = _train_sgd(train_set, len(languages), settings, rng)
    calibration = _calibrate(
        calibration_set or train_set, embeddings, weights, settings
    )
    # Project the embeddings onto the subspace the softmax uses, which is small with few languages.
    basis, weights = np.linalg.qr(weights)
    embeddings = np.ascontiguousarray((embeddings @ basis).T)
    return LanguageClassifier(
        languages, embeddings, weights, *calibration, settings.min_confidence
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, its calibrated probability ``score``, and ``accepted``.

    Predictions use the full text and no other column. Null texts and texts without letters are
    labelled ``und``, score 0 and are rejected. Ties between languages are broken alphabetically. A
    classifier with no languages returns ``und`` and 0 for every row, and accepts any text with a
    letter. Rows are classified independently: duplicates, other columns and empty input pass
    through.
    """
    broadcast = CachedBroadcast(documents.sparkSession, classifier)
    prediction = map_texts(
        text,
        lambda texts: broadcast.value.predict(texts),
        "struct<lang_pred: string, score: double, accepted: boolean>",
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "accepted")}
    )


@dataclass(frozen=True)
class _Example:
    """A labelled text, stored as the relative frequency of each bucket in its ``size`` subwords."""

    buckets: np.ndarray
    shares: np.ndarray
    size: int
    language: int

    @classmethod
    def of(cls, words: list[str], language: int, n_buckets: int) -> "_Example":
        hashed, _ = _hash_subwords(words, n_buckets)
        buckets, counts = np.unique(
            hashed[hashed != n_buckets].astype(np.int32), return_counts=True
        )
        return cls(
            buckets, (counts / counts.sum()).astype(np.float32), counts.sum(), language
        )


def _hash_subwords(words: list[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return subword buckets by length (row) and start (column), and each word's column offsets.

    Positions where no subword starts hold the padding bucket, ``n_buckets``.
    """
    joined = " ".join(["", *words, ""]).lower() + " " * (_LONGEST_SUBWORD - 2)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_word_char = code_points != ord(" ")
    n_starts = len(code_points) - _LONGEST_SUBWORD + 1
    buckets = np.empty((_LONGEST_SUBWORD, n_starts), np.intp)
    hashes = np.zeros(n_starts, np.uint64)
    within_word = np.ones(n_starts, bool)
    for offset, row in enumerate(buckets):
        hashes = mix_hashes(hashes + code_points[offset : offset + n_starts])
        if offset >= 2:
            within_word &= is_word_char[offset - 1 : offset - 1 + n_starts]
        row[:] = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        row[~(within_word if offset else is_word_char[:n_starts])] = n_buckets
    return buckets, np.flatnonzero(~is_word_char[: n_starts + 1])


def _draw_sample(
    labelled: DataFrame, settings: LanguageSettings, text: str, label: str
) -> list[Row]:
    valid_rows = (
        labelled.select(
            F.make_valid_utf8(text).alias("text"),
            F.col(label).cast("string").alias("label"),
        )
        .filter(F.isnotnull("label") & F.col("text").rlike(_LETTER))
        .withColumn("draw", F.xxhash64("text", "label", F.lit(settings.seed)))
    )
    # Downsample each language before ranking, or a common one would send all its rows to one task.
    row_hashes = checkpoint_and_free_shuffles(
        valid_rows.select(
            "label", "draw", F.octet_length("text").alias("size")
        ).distinct()
    )
    with_counts = Lookup.of(
        checkpoint_and_free_shuffles(row_hashes.groupBy("label").count()), ["label"]
    ).attach(row_hashes)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    candidates = (
        with_counts.filter(
            F.pmod("draw", "count") < _EXTRA_SAMPLES + settings.rows_per_language
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= settings.rows_per_language)
        .orderBy("place", "draw")
    )
    selected, remaining_bytes = [], settings.max_bytes
    for row in candidates.take(settings.max_rows):
        if row.size <= remaining_bytes:
            selected.append([row.draw])
            remaining_bytes -= row.size
    sample_keys = F.broadcast(
        create_small_frame(valid_rows.sparkSession, selected, "draw long")
    )
    return sorted(
        valid_rows.join(sample_keys, "draw", "left_semi").distinct().collect()
    )


def _train_sgd(
    examples: list[_Example], n_languages: int, settings: LanguageSettings, rng
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((settings.buckets + 1, settings.dimensions), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, n_languages)
    )
    weights = weights.astype(np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, index in enumerate(order):
        example = examples[index]
        learning_rate = settings.learning_rate * (1 - step / len(order))
        vectors = embeddings.take(example.buckets, axis=0)
        pooled = example.shares @ vectors
        error = _softmax(pooled @ weights)
        error[example.language] -= 1
        # Normalise both updates so long and short texts change the logits by the same amount.
        step_sizes = example.shares * (
            learning_rate / (example.shares @ example.shares)
        )
        embeddings[example.buckets] = vectors - np.outer(step_sizes, weights @ error)
        weights -= np.outer(pooled, error) * (
            learning_rate / (settings.dimensions + pooled @ pooled)
        )
    return embeddings, weights


def _calibrate(
    examples: list[_Example],
    embeddings: np.ndarray,
    weights: np.ndarray,
    settings: LanguageSettings,
) -> tuple[float, float]:
    """Grid-search ``sharpness`` and ``half_evidence`` to maximise the likelihood of the labels."""
    logits = (
        np.array(
            [example.shares @ embeddings[example.buckets] for example in examples],
            float,
        )
        @ weights
    )
    n_subwords = np.array([example.size for example in examples])
    labels = np.array([example.language for example in examples])

    def negative_log_likelihood(params: tuple[float, float]) -> float:
        probs = _calibrated_probabilities(logits, n_subwords, *params)[
            np.arange(len(labels)), labels
        ]
        return -np.log(
            probs + settings.label_noise * (1 / logits.shape[1] - probs)
        ).sum()

    return min(
        product(_SHARPNESS_GRID.tolist(), _HALF_EVIDENCE_GRID),
        key=negative_log_likelihood,
    )


def _calibrated_probabilities(
    logits: np.ndarray, n_subwords: np.ndarray, sharpness: float, half_evidence: float
) -> np.ndarray:
    return _softmax(
        logits * (sharpness * n_subwords / (n_subwords + half_evidence))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
