"""Train a maximum-entropy language model on a corpus and score documents with it.

Texts are tokenized into ASCII-lowercased words followed by one end token. All training words are
counted exactly, and every context word is represented by its own 64-bit hash. The most frequent
words are predicted by the broadcast part of the model. For the remaining *rare* words, that part
predicts a hashed subclass, and a per-subclass model, stored as a DataFrame row, predicts the word
from the same context. The probabilities of all seen words, the end token and a single unknown token
sum to 1.

Training makes one pass over the corpus in a few synchronous steps. In each step, every task runs
gradient descent on its partition from the same initial weights, and Spark averages the updates
block by block. A separate pass shuffles each rare-word occurrence to the task that trains its
subclass.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.execution import CachedBroadcast, checkpoint_and_free_shuffles
from tripclock.llm.maxent import (
    BRANCHING_FACTOR,
    MAX_WEIGHT,
    CONTEXT_LENGTH,
    TEMPLATES,
    ClassTree,
    AdaGradOptimiser,
    Scorer,
    build_histories,
)
from tripclock.llm.words import (
    Words,
    iter_chunks,
    to_list_array,
    map_texts,
    segment_sums,
    to_struct_array,
)

SMOOTHING = 0.5

_BLOCK_WEIGHTS = 1 << 14
_END_HASH = 0

# Approximate number of rare-word occurrences a task holds in memory at a time.
_GROUP_USES = 1 << 19
_OCCURRENCES_PER_COLUMN = 8
_MIN_SUBCLASS_WIDTH = 1 << 10

_HISTORY_COLUMNS = [f"earlier{distance + 1}" for distance in range(CONTEXT_LENGTH)]
_OCCURRENCE_FIELDS = ", ".join(
    f"{name}: long" for name in ("subclass", "word", *_HISTORY_COLUMNS)
)


@dataclass(frozen=True)
class ModelSettings:
    """Language model training settings.

    ``common_words`` and ``width`` (features per template) set the size of the broadcast model. Its
    weights are averaged ``steps`` times during the training pass. All other words are hashed into
    enough subclasses to hold about ``subclass_words`` words each.
    """

    common_words: int = 1 << 18
    width: int = 1 << 16
    steps: int = 3
    learning_rate: float = 0.2
    subclass_words: int = 1 << 12


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token ids: common words by their hash, and all others by its remainder.

    ``counts`` is ordered as common words, unknown token, end token, then subclasses.
    """

    hashes: np.ndarray
    counts: np.ndarray
    by_remainder: np.ndarray

    @property
    def unknown(self) -> int:
        return len(self.hashes)

    @property
    def end(self) -> int:
        return self.unknown + 1

    @cached_property
    def _numbers(self) -> dict[int, int]:
        return {
            word_hash: token_id
            for token_id, word_hash in enumerate(self.hashes.tolist())
        }

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, the per-text offsets and each token's word hash."""
        words = Words.split(pc.ascii_lower(texts))
        hashes = words.hashes().view(np.int64)
        fallback_ids = self.by_remainder[hashes % len(self.by_remainder)]
        token_ids = np.fromiter(
            map(self._numbers.get, hashes.tolist(), fallback_ids.tolist()), np.intp
        )
        return (
            np.insert(token_ids[words.codes], words.offsets[1:], self.end),
            words.offsets + np.arange(len(words.offsets)),
            np.insert(hashes[words.codes], words.offsets[1:], _END_HASH),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy language model.

    ``masses`` holds the smoothed token counts, whose sum is the unigram denominator. ``subclasses``
    holds the pickled ``model`` (words, masses, tree and weights) of each ``subclass``.
    """

    subclasses: DataFrame
    vocabulary: Vocabulary
    masses: np.ndarray
    tree: ClassTree
    weights: np.ndarray


def train_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings(), text: str = "text"
) -> LanguageModel:
    """Train a model on every token of every row, treating null texts as empty.

    Counts are exact. Weights vary slightly with the partitioning, since tasks train independently
    between averaging steps. Ties in word frequency are broken by hash. If the input is empty, every
    token is unknown.
    """
    texts = documents.select(F.make_valid_utf8(text).alias("text"))
    vocabulary, masses = _count_tokens(texts, settings)
    subclasses = _train_subclasses(texts, vocabulary, settings.learning_rate)
    weights = _initial_weights(settings.width)
    model = LanguageModel(subclasses, vocabulary, masses, ClassTree.of(masses), weights)
    # Give each task about as many tokens as the weights it emits, to limit the volume of updates.
    n_tasks = 1 + int(model.vocabulary.counts.sum()) // (
        settings.steps * model.weights.size
    )
    for step in range(settings.steps):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(settings.steps)) == step)
        learning_rate = settings.learning_rate / math.sqrt(step + 1)
        weights = model.weights + _mean_weight_update(
            shard.coalesce(n_tasks), model, learning_rate
        )
        model = replace(model, weights=weights.clip(-MAX_WEIGHT, MAX_WEIGHT))
    return model


def score_documents(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and two scores for each row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under the smoothed unigram model. ``n_known`` counts the tokens seen in training. A null or
    empty text consists of just the end token. Rows are scored independently, even if their ids are
    null or duplicated. No other columns are read, and empty input gives empty output.
    """
    scoring_state = model.vocabulary, model.masses, Scorer(model.tree, model.weights)
    broadcast = CachedBroadcast(documents.sparkSession, scoring_state)
    train_tokens = int(model.vocabulary.counts.sum())
    # With no training data, the end token counts as unknown and adds no probability mass.
    denominator = float(model.masses.sum()) if train_tokens else SMOOTHING

    def score_tokens(texts: pa.Array) -> pa.Array:
        vocabulary, masses, scorer = broadcast.value
        tokens, offsets, hashes = vocabulary.tokenize(texts)
        log_probs = scorer.log10_chances(tokens, offsets, hashes)
        is_known = (vocabulary.counts[tokens] > 0) & (tokens <= vocabulary.end)
        rare_idx = np.flatnonzero(tokens > vocabulary.end)
        histories = build_histories(hashes, offsets, rare_idx)
        # Only the subclass model can tell if a rare word was seen, so also score it as unknown.
        unknown_log_probs = scorer.log10_chances_after(
            np.full(len(rare_idx), vocabulary.unknown), histories
        )
        occurrences = to_struct_array(
            **_build_occurrences(tokens[rare_idx], hashes[rare_idx], histories),
            if_unknown=unknown_log_probs - log_probs[rare_idx],
        )
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_known=segment_sums(is_known, offsets),
            base_score=segment_sums(np.log10(masses / denominator)[tokens], offsets),
            score=segment_sums(log_probs, offsets),
            uses=to_list_array(occurrences, np.searchsorted(rare_idx, offsets)),
        )

    fields = (
        "n_tokens: long, n_known: long, base_score: double, score: double, "
        f"uses: array<struct<{_OCCURRENCE_FIELDS}, if_unknown: double>>"
    )
    scored = checkpoint_and_free_shuffles(
        documents.select(
            "doc_id", map_texts(text, score_tokens, f"struct<{fields}>").alias("scored")
        )
        .select("doc_id", "scored.*")
        .withColumn("row", F.monotonically_increasing_id())
    )

    occurrences = scored.select("row", F.posexplode("uses")).select(
        "row", "pos", "col.*"
    )
    rare_scores = _score_in_subclasses(occurrences, model.subclasses)
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        *(
            (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name)
            for name in ("base_score", "score")
        ),
    )


def _count_tokens(
    texts: DataFrame, settings: ModelSettings
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and smoothed token counts, summing each subclass over its words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words = Words.split(pc.ascii_lower(chunk))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch(
                [words.hashes().view(np.int64), counts], ["word", "count"]
            )

    partial_counts = texts.mapInArrow(count_words, "word long, count long").filter(
        "count > 0"
    )
    word_counts = checkpoint_and_free_shuffles(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_distinct, n_words = word_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    common_words = _most_frequent_words(word_counts, settings.common_words)

    hashes, counts = common_words["word"].to_numpy(), common_words["count"].to_numpy()
    n_buckets = max(
        math.ceil((n_distinct - len(common_words)) / settings.subclass_words),
        1 + (n_words - int(counts.sum())) // _GROUP_USES,
    )
    bucket_sizes, occurrence_counts = np.zeros((2, n_buckets), np.int64)
    bucket_totals = word_counts.groupBy(F.pmod("word", F.lit(n_buckets))).agg(
        F.count("*"), F.sum("count")
    )
    for bucket, *totals in bucket_totals.collect():
        bucket_sizes[bucket], occurrence_counts[bucket] = totals
    np.subtract.at(bucket_sizes, hashes % n_buckets, 1)
    np.subtract.at(occurrence_counts, hashes % n_buckets, counts)

    is_nonempty = bucket_sizes > 0
    unknown_id = len(common_words)
    counts = np.concatenate(
        [counts, [0, texts.count()], occurrence_counts[is_nonempty]]
    )
    masses = counts + SMOOTHING * np.append(
        np.ones(unknown_id + 2), bucket_sizes[is_nonempty]
    )
    by_remainder = np.where(
        is_nonempty, unknown_id + 1 + np.cumsum(is_nonempty), unknown_id
    )
    return Vocabulary(hashes, counts, by_remainder), masses


def _most_frequent_words(word_counts: DataFrame, most: int) -> pa.Table:
    """Return the top ``most`` words, prefiltering by count histogram to shrink the final merge."""
    bit_length = F.length(F.bin("count")).alias("bits")
    running_total, min_bits = 0, 0
    for min_bits, n_words in sorted(
        word_counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total >= most:
            break
    candidates = word_counts.filter(bit_length >= min_bits)
    return candidates.orderBy(F.desc("count"), "word").limit(most).toArrow()


def _initial_weights(width: int) -> np.ndarray:
    """Return all-zero weights, which make a model equivalent to the smoothed unigram model."""
    return np.zeros((len(TEMPLATES), BRANCHING_FACTOR, width), np.float32)


def _build_occurrences(
    subclasses: np.ndarray, words: np.ndarray, histories: np.ndarray
) -> dict[str, np.ndarray]:
    return {"subclass": subclasses, "word": words} | dict(
        zip(_HISTORY_COLUMNS, histories, strict=True)
    )


def _stack_histories(uses: pa.Table) -> np.ndarray:
    return np.stack([uses[name].to_numpy() for name in _HISTORY_COLUMNS])


def _train_subclasses(
    texts: DataFrame, vocabulary: Vocabulary, learning_rate: float
) -> DataFrame:
    """Train one model per subclass, with a leaf per word and weights sized by occurrence count."""
    broadcast = CachedBroadcast(texts.sparkSession, vocabulary)

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            tokens, offsets, hashes = broadcast.value.tokenize(chunk)
            rare_idx = np.flatnonzero(tokens > broadcast.value.end)
            yield pa.record_batch(
                _build_occurrences(
                    tokens[rare_idx],
                    hashes[rare_idx],
                    build_histories(hashes, offsets, rare_idx),
                )
            )

    def train_subclass(uses: pa.Table) -> pa.Table:
        words, tokens = np.unique(uses["word"].to_numpy(), return_inverse=True)
        masses = np.bincount(tokens) + SMOOTHING
        tree = None
        weights = None
        if len(words) > 1:
            width = max(len(uses) // _OCCURRENCES_PER_COLUMN, _MIN_SUBCLASS_WIDTH)
            optimiser = AdaGradOptimiser(
                tree := ClassTree.of(masses), _initial_weights(width), learning_rate
            )
            optimiser.learn(tokens, _stack_histories(uses))
            weights = optimiser.weights.clip(-MAX_WEIGHT, MAX_WEIGHT).astype(np.float16)
        pickled_model = pickle.dumps((words, masses, tree and vars(tree), weights))
        return pa.table({"subclass": uses["subclass"][:1], "model": [pickled_model]})

    has_rare_words = len(vocabulary.counts) > vocabulary.end + 1
    occurrences = texts.filter(F.lit(has_rare_words)).mapInArrow(
        extract_occurrences, f"struct<{_OCCURRENCE_FIELDS}>"
    )
    models = checkpoint_and_free_shuffles(
        occurrences.groupBy("subclass").applyInArrow(
            train_subclass, "subclass long, model binary"
        )
    )
    broadcast.release()
    return models


def _score_in_subclasses(uses: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Return the rare-word contribution to the known-token count and both scores, per ``row``.

    To avoid skew, the occurrences of a frequent subclass are salted across several groups, each
    with a copy of the subclass model.
    """

    def score_group(group: pa.Table, models: pa.Table) -> pa.Table:
        words, masses, tree, weights = pickle.loads(models["model"][0].as_py())
        hashes = group["word"].to_numpy()
        tokens = np.searchsorted(words, hashes).clip(max=len(words) - 1)
        is_known, log_probs = words[tokens] == hashes, 0.0
        if tree:
            scorer = Scorer(ClassTree(**tree), weights.astype(np.float32))
            log_probs = scorer.log10_chances_after(tokens, _stack_histories(group))
        unigram_probs = np.where(is_known, masses[tokens], SMOOTHING) / masses.sum()
        scores = np.where(is_known, log_probs, group["if_unknown"].to_numpy())
        columns = [
            group["row"],
            is_known.astype(np.int64),
            np.log10(unigram_probs),
            scores,
        ]
        return pa.table(columns, ["row", *metric_names])

    metric_names = "rare_known", "rare_base_score", "rare_score"
    salt_counts = uses.groupBy("subclass").agg(
        F.ceil(F.count("*") / _GROUP_USES).alias("parts")
    )
    salt_counts = F.broadcast(checkpoint_and_free_shuffles(salt_counts))
    salted = uses.join(salt_counts, "subclass").withColumn(
        "part", F.pmod(F.xxhash64("row", "pos"), F.col("parts"))
    )
    replicated_models = subclasses.join(salt_counts, "subclass").select(
        "subclass",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "model",
    )
    return (
        salted.drop("pos", "parts")
        .groupBy("subclass", "part")
        .cogroup(replicated_models.groupBy("subclass", "part"))
        .applyInArrow(
            score_group,
            "row long, rare_known long, rare_base_score double, rare_score double",
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in metric_names))
    )


def _mean_weight_update(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> np.ndarray:
    """Train on each partition and return the mean weight update, weighted by token count."""
    broadcast = CachedBroadcast(
        texts.sparkSession, (model.vocabulary, model.tree, model.weights)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tree, weights = broadcast.value
        optimiser = AdaGradOptimiser(tree, weights, learning_rate)
        n_tokens = 0
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            tokens, offsets, hashes = vocabulary.tokenize(chunk)
            optimiser.learn(tokens, build_histories(hashes, offsets))
            n_tokens += len(tokens)
        update = (optimiser.weights - weights).astype(np.float16).ravel()
        starts = np.arange(0, len(update), _BLOCK_WEIGHTS)
        blocks = [update[start : start + _BLOCK_WEIGHTS].tobytes() for start in starts]
        if n_tokens:
            yield pa.record_batch(
                [starts, np.full(len(starts), n_tokens), blocks],
                ["start", "seen", "change"],
            )

    def average_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0.0, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            weighted_sum += row["seen"] * np.frombuffer(
                row["change"], np.float16
            ).astype(np.float64)
            n_tokens += row["seen"]
        mean = (weighted_sum / n_tokens).astype(np.float32).tobytes()
        yield pa.record_batch([[key[0].as_py()], [mean]], ["start", "change"])

    partition_updates = texts.mapInArrow(
        train_partition, "start long, seen long, change binary"
    )
    block_means = checkpoint_and_free_shuffles(
        partition_updates.groupBy("start").applyInArrow(
            average_updates, "start long, change binary"
        )
    )
    broadcast.release()
    update = np.zeros(model.weights.size, np.float32)
    for start, block in block_means.collect():
        update[start : start + _BLOCK_WEIGHTS] = np.frombuffer(block, np.float32)
    return update.reshape(model.weights.shape)
