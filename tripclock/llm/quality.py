"""Quality filtering: score whether a document resembles a trusted corpus more than the raw one.

Word unigrams and bigrams are hashed into buckets, and each corpus is modelled as a multinomial over
the buckets, as in Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). A document's score is its log-likelihood ratio per n-gram, compared with a fixed threshold;
there is no resampling. Only built-in Spark functions are used, and scoring requires no shuffle.

A large cluster of duplicates would make its own n-grams typical of the raw corpus and be rejected
regardless of quality. Every text is counted, but the total weight of each cluster is capped.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.llm.columns import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)
from tripclock.llm.execution import checkpoint_and_free_shuffles
from tripclock.llm.words import WORD, split_words
from tripclock.operators.frames import union_all

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL = "[#*$%&|<>]"

_WINDOW_SIZE = 3
_CALIBRATION_INTERVAL = 4
_SCORE_STEP = 0.001
_POSITION_BITS = 32
_NUM_MINHASHES = 5
# Weights are fixed-point integers at this scale, so their sums do not depend on row order.
_WEIGHT_SCALE = 1 << 16


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality model.

    ``smoothing`` is added to each bucket of both corpora after scaling to the trusted corpus size.

    The threshold is ``median - tolerance * (median - p10)`` over the scores of held-out trusted
    documents. It is capped at ``highest_threshold``, so a text is not rejected for a minor
    difference, such as a passage that is repeated in the raw corpus.

    The duplicates and near-duplicates of a text together count for at most ``crowd_share`` of the
    raw documents, or for one document if that is greater. A value of 1 disables downweighting.
    """

    buckets: int = 1 << 17
    smoothing: float = 2.0
    tolerance: float = 2.5
    highest_threshold: float = -0.25
    crowd_share: float = 1e-4

    def __post_init__(self):
        if not 0 < self.crowd_share <= 1:
            raise ValueError("crowd_share must lie above 0 and not above 1")


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model.

    ``log_ratios`` has a single row with an array of log(trusted / raw frequency) per bucket.
    """

    log_ratios: DataFrame
    buckets: int
    threshold: float


def select_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DataFrame:
    """Return documents labelled quality 1 and not toxic, sampling at most ``max_rows`` ids by hash.

    Null quality is untrusted, null toxicity counts as non-toxic, and duplicate labels count once.
    """
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    ids = (
        trusted_labels.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return documents.join(F.broadcast(ids), "doc_id", "left_semi")


def fit_quality_model(
    raw: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = QualitySettings(),
    text_col: str = "text",
) -> QualityModel:
    """Count the n-grams of every text in both corpora and calibrate the threshold.

    Null texts are treated as empty, and repeated rows as duplicates. If the trusted corpus has no
    words, every ratio is 1 and only the base rules reject documents.
    """
    trusted = checkpoint_and_free_shuffles(
        trusted.select(F.col(text_col).alias("text"))
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_INTERVAL)) == 0
    corpora = {
        "raw": raw.select(F.col(text_col).alias("text")),
        "most": trusted.filter(~is_holdout),
        "rest": trusted.filter(is_holdout),
    }
    minhash_weights = _find_frequent_minhashes(corpora["raw"], settings.crowd_share)
    counts = _count_ngrams(corpora, minhash_weights, settings.buckets)
    log_ratios = _log_ratios(counts, F.col("most") + F.col("rest"), settings.smoothing)

    holdout = _with_words(corpora["rest"].distinct())
    scores = _with_score(
        holdout,
        _log_ratios(counts, F.col("most"), settings.smoothing),
        settings.buckets,
    )
    # Quantized scores have few distinct values, which bounds the state of the exact percentile.
    percentiles = F.percentile(F.floor(F.col("score") / _SCORE_STEP), [0.1, 0.5])
    p10, median = scores.agg(percentiles).first()[0] or (0.0, 0.0)
    threshold = (median - settings.tolerance * (median - p10)) * _SCORE_STEP
    return QualityModel(
        log_ratios, settings.buckets, min(threshold, settings.highest_threshold)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace these quality columns, all computed from the full text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    - ``base_failed``: fewer than 50 words, or more than half of them repeated.
    - ``log_ratio``: the score, null for a text without words.
    - ``kept``: not ``base_failed``, and a score at or above the threshold.

    A null text is treated as empty: all counts are 0 and it is rejected. Rows are scored
    independently, so duplicates get the same result. Other columns and empty tables pass through.
    """
    words = F.col("words")
    text = F.coalesce("text", F.lit(""))
    df = _with_words(stash_columns(documents, text=F.col(text_col)))
    df = with_columns_evaluated_once(
        df,
        windows=_hashed_windows(F.col("hashes"), F.col("pairs")),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    )
    df = with_columns_evaluated_once(df, by_hash=F.sort_array("windows"))
    df = with_columns_evaluated_once(
        df, alike=_windows_with_duplicate_hashes(words, F.col("by_hash"))
    )
    df = with_columns_evaluated_once(df, repeats=_repeated_positions(F.col("alike")))
    df = with_columns_evaluated_once(
        _with_score(df, model.log_ratios, model.buckets),
        covered=_count_covered_words(F.col("repeats")),
        log_ratio=F.col("score"),
    )

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("covered"),
    }
    new_cols = {name: metric.cast("long") for name, metric in metrics.items()}
    is_repetitive = (
        100 * new_cols["n_repeat_words"] > MAX_REPEATED_PERCENT * new_cols["n_words"]
    )
    new_cols["base_failed"] = (new_cols["n_words"] < MIN_WORDS) | is_repetitive
    new_cols["log_ratio"] = F.col("log_ratio")
    new_cols["kept"] = ~new_cols["base_failed"] & (
        new_cols["log_ratio"] >= model.threshold
    )
    return restore_columns(df, documents, new_cols)


def _with_words(df: DataFrame) -> DataFrame:
    """Add ``words``, their unigram ``hashes``, and their bigram hashes as ``pairs``.

    The last word is paired with null. Spark interprets a lambda for every element, so adjacent
    words are aligned by shifting whole arrays rather than by index lookups, here and below.
    """
    hashes = F.col("hashes")
    df = with_columns_evaluated_once(df, words=split_words(F.col("text")))
    df = with_columns_evaluated_once(
        df, hashes=F.transform("words", lambda word: F.hash(word))
    )
    bigrams = F.zip_with(
        hashes, _drop_first(hashes, 1), lambda left, right: F.hash(left, right)
    )
    return with_columns_evaluated_once(df, pairs=bigrams)


def _drop_first(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, F.size(items))


def _ngrams() -> Column:
    return F.concat("hashes", "pairs")


def _with_minhashes(texts: DataFrame) -> DataFrame:
    """Return each text's hashed n-grams and, as ``marks``, the bottom-k MinHash of its 4-grams."""
    bigrams = F.col("pairs")
    shingles = F.zip_with(
        bigrams, _drop_first(bigrams, 2), lambda left, right: F.xxhash64(left, right)
    )
    full_shingles = F.slice("runs", 1, F.greatest(F.size("runs") - 3, F.lit(1)))
    df = with_columns_evaluated_once(
        _with_words(texts).select("hashes", bigrams), runs=shingles
    )
    return with_columns_evaluated_once(
        df, marks=F.slice(F.sort_array(full_shingles), 1, _NUM_MINHASHES)
    )


def _find_frequent_minhashes(raw: DataFrame, max_fraction: float) -> DataFrame:
    """Return each MinHash value (``mark``) found in more than ``max_fraction`` of the texts.

    Its ``weight`` scales its count down to that fraction. The result has fewer than
    ``_NUM_MINHASHES / max_fraction`` rows, regardless of corpus size.
    """
    max_count = max(1.0, max_fraction * raw.count())
    minhashes = _with_minhashes(raw).select(
        F.explode(F.array_distinct("marks")).alias("mark")
    )
    frequent = minhashes.groupBy("mark").count().filter(F.col("count") > max_count)
    weight = F.ceil(_WEIGHT_SCALE * max_count / F.col("count"))
    return checkpoint_and_free_shuffles(frequent.select("mark", weight.alias("weight")))


def _with_weight(texts: DataFrame, minhash_weights: DataFrame) -> DataFrame:
    """Weight each text by its second most frequent MinHash value.

    A single frequent value is not enough, as it may come from a quoted passage.
    """
    df, weights = _with_minhashes(texts), []
    for i in range(_NUM_MINHASHES):
        minhash_col = f"mark_{i}"
        weight_col = f"weight_{i}"
        lookup = F.broadcast(minhash_weights.toDF(minhash_col, weight_col))
        df = df.withColumn(minhash_col, F.get("marks", i)).join(
            lookup, minhash_col, "left"
        )
        weights.append(F.coalesce(weight_col, F.lit(_WEIGHT_SCALE)))
    return with_columns_evaluated_once(df, weight=F.sort_array(F.array(*weights))[1])


def _count_ngrams(
    corpora: Mapping[str, DataFrame], minhash_weights: DataFrame, n_buckets: int
) -> DataFrame:
    """Return one row per bucket, with a column of weighted n-gram counts for each corpus."""

    def count_by_bucket(name: str) -> DataFrame:
        ngrams = _with_weight(corpora[name], minhash_weights).select(
            "weight", F.explode(_ngrams())
        )
        bucketed = ngrams.withColumn("bucket", F.pmod("col", F.lit(n_buckets)))
        return bucketed.groupBy("bucket").agg(
            (F.sum("weight") / _WEIGHT_SCALE).alias(name)
        )

    all_buckets = (
        corpora["raw"].sparkSession.range(n_buckets).selectExpr("int(id) AS bucket")
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in corpora)
    return checkpoint_and_free_shuffles(
        union_all([all_buckets, *map(count_by_bucket, corpora)])
        .groupBy("bucket")
        .agg(*totals)
    )


def _log_ratios(
    counts: DataFrame, trusted_count: Column, smoothing: float
) -> DataFrame:
    """Aggregate per-bucket log-ratios into one array, whose length is independent of the corpus."""
    scale = (
        counts.agg(F.try_divide(F.sum(trusted_count), F.sum("raw"))).first()[0] or 0.0
    )
    log_ratio = F.log((trusted_count + smoothing) / (F.col("raw") * scale + smoothing))
    entries = F.collect_list(F.struct("bucket", log_ratio.alias("log_ratio")))
    return checkpoint_and_free_shuffles(
        counts.agg(F.sort_array(entries)["log_ratio"].alias("values"))
    )


def _with_score(df: DataFrame, log_ratios: DataFrame, n_buckets: int) -> DataFrame:
    """Add each text's mean n-gram log-ratio. Tasks receive the lookup table as one constant."""
    lookup = F.col("table")
    total = F.aggregate(
        _ngrams(),
        F.lit(0.0),
        lambda acc, ngram: acc + lookup[F.pmod(ngram, F.lit(n_buckets))],
    )
    scored = df.withColumn("table", log_ratios.scalar())
    return scored.withColumn("score", F.try_divide(total, 2.0 * F.size("hashes"))).drop(
        "table"
    )


def _hashed_windows(hashes: Column, bigrams: Column) -> Column:
    """Pack each trigram into a long: its hash in the high bits and its position in the low bits."""
    prefixes = F.slice(bigrams, 1, F.greatest(F.size(bigrams) - 2, F.lit(0)))
    trigrams = F.zip_with(
        prefixes, _drop_first(hashes, 2), lambda bigram, word: F.xxhash64(bigram, word)
    )
    return F.transform(
        trigrams, lambda trigram, i: F.shiftleft(trigram, _POSITION_BITS).bitwiseOR(i)
    )


def _windows_with_duplicate_hashes(words: Column, sorted_trigrams: Column) -> Column:
    """Return the text and position of the few trigrams with a duplicate hash, sorted by text."""

    def unpack(trigram: Column) -> Column:
        position = trigram.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        text = F.concat_ws(
            " ", *(words[position + offset] for offset in range(_WINDOW_SIZE))
        )
        return F.struct(text.alias("spelling"), position.alias("place"))

    def pair_if_same_hash(trigram: Column, next_trigram: Column) -> Column:
        hash_diff = F.shiftright(trigram.bitwiseXOR(next_trigram), _POSITION_BITS)
        return F.when(hash_diff == 0, F.array(trigram, next_trigram))

    candidates = F.flatten(
        F.array_compact(
            F.zip_with(
                sorted_trigrams, _drop_first(sorted_trigrams, 1), pair_if_same_hash
            )
        )
    )
    return F.sort_array(F.transform(F.array_distinct(candidates), unpack))


def _repeated_positions(candidates: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return trigram["spelling"].isin(
            *(F.get(candidates, i + offset)["spelling"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(candidates, is_repeated)["place"])


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by the trigrams that start at the given ascending positions."""
    increments = F.transform(
        positions,
        lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(_WINDOW_SIZE)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)
