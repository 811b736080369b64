import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tripclock.llm.quality import (
    QualitySettings,
    fit_quality_model,
    score_quality,
    select_trusted_documents,
)
from tripclock.llm.queries import document_quality
from tripclock.llm.words import split_words
from tripclock.operators.frames import create_small_frame
from tripclock.sources.inputs import read_table


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def test_metrics_match_reference_on_edge_cases_with_empty_trusted_corpus(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(60)]
    texts = ["".join(rng.choices("ab#  \n\r", k=n)) for n in range(0, 400, 7)]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)]
    texts += [" ".join(unique_words[:n] + unique_words[:15]) for n in (44, 45)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 150_000), "again " * 50_000]
    df = with_conflicting_columns(
        documents(spark, texts), "words", "row", "KEPT", "table", "a.b"
    )
    model = fit_quality_model(df, df.limit(0))
    for doc_id, row in collect_by_doc_id(score_quality(df, model)).items():
        expected = reference_metrics(texts[doc_id])
        assert {name: row[name] for name in expected} == expected
        assert (row.kept, row.words, row["a.b"]) == (
            not row.base_failed,
            "mine",
            "mine",
        )


def test_score_is_mean_log_ratio_of_hashed_ngrams(spark):
    df = documents(spark, [prose(n, 60, "en" if n < 20 else "de") for n in range(30)])
    settings = QualitySettings(buckets=512)
    model = fit_quality_model(df, df.where("doc_id < 12"), settings)
    scored_df = score_quality(df, model).withColumn("w", split_words(F.col("text")))
    bigram_hash_sql = "hash(hash(x), nvl2(get(w, i + 1), hash(w[i + 1]), null))"
    hashes_sql = (
        f"transform(w, x -> hash(x)) || transform(w, (x, i) -> {bigram_hash_sql})"
    )
    rows = sorted(scored_df.withColumn("hashes", F.expr(hashes_sql)).collect())
    counts = np.array(
        [np.bincount(np.mod(row.hashes, 512), minlength=512) for row in rows]
    )
    trusted = counts[:12].sum(axis=0)
    raw = counts.sum(axis=0)
    ratios = (trusted + settings.smoothing) / (
        raw * trusted.sum() / raw.sum() + settings.smoothing
    )
    assert [row.log_ratio for row in rows] == pytest.approx(
        counts @ np.log(ratios) / 120
    )
    assert [row.kept for row in rows] == [
        row.log_ratio >= model.threshold for row in rows
    ]


def test_filters_low_quality_text_without_udfs_shuffles_or_joins(
    spark, medium_dir, capsys
):
    scored_df = document_quality(spark, medium_dir)
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange|Join", capsys.readouterr().out)
    joined_df = scored_df.where("NOT base_failed").join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    )
    keep_rates = dict(
        joined_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] == 1 and keep_rates[0] < 0.15 and keep_rates[None] > 0.88


@pytest.mark.parametrize("edits", [0, 2], ids=["copies", "near copies"])
def test_keeps_clean_text_when_unlabelled_duplicates_are_a_third_of_rows(spark, edits):
    def make_duplicate(seed):
        rng = random.Random(seed)
        tokens = prose(-1, 150).split()
        for index in rng.sample(range(len(tokens)), edits):
            tokens[index] = prose((seed, index), 1)
        return " ".join(tokens)

    clean = [prose(n, 150) for n in range(540)] + [
        make_duplicate(n) for n in range(300)
    ]
    # Synthetic low-quality documents.
    low_quality = [prose(1000 + n, 150).replace(" ", " $$$ ## ") for n in range(60)]
    df = documents(spark, clean + low_quality)

    def get_kept_doc_ids(settings):
        model = fit_quality_model(df, df.where("doc_id < 270"), settings)
        return set(collect_by_doc_id(score_quality(df, model).where("kept")))

    assert get_kept_doc_ids(QualitySettings()) == set(range(len(clean)))
    if not edits:
        assert get_kept_doc_ids(QualitySettings(crowd_share=1)) == set(range(540))


def test_trusted_documents_are_high_quality_and_not_flagged_toxic(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, None, 0),
        (4, 0, 0),
        (None, 1, 0),
    ]
    labels = create_small_frame(spark, labels, "doc_id long, quality int, toxic int")
    trusted_df = select_trusted_documents(documents(spark, "abcdef"), labels)
    assert sorted(trusted_df.collect()) == [(0, "a"), (1, "b")]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )
