import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tripclock.llm import language_model
from tripclock.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tripclock.llm.maxent import BRANCHING_FACTOR, TEMPLATES, ClassTree, Scorer
from tripclock.llm.queries import document_likelihoods

SMALL_MODEL_SETTINGS = ModelSettings(common_words=40, width=4096)


def tokens(text):
    return [*words(text, lower=True), None]


@pytest.mark.parametrize("n_training", [0, 20])
def test_counts_and_base_scores_are_exact_for_common_and_rare_words(spark, n_training):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(12)),
        prose(1).upper(),
        prose(99, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "score", "row", "word", "count"
    )
    model = train_language_model(
        df.where(f"doc_id < {n_training}"), SMALL_MODEL_SETTINGS
    )
    counts = Counter(token for text in texts[:n_training] for token in tokens(text))
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    scored_rows = score_documents(df.union(df), model).collect()
    assert len(scored_rows) == 2 * len(texts)
    for row in scored_rows:
        doc_tokens = tokens(texts[row.doc_id])
        assert row[1:4] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        expected_score = math.fsum(
            math.log10((counts[token] + 0.5) / denominator) for token in doc_tokens
        )
        assert (
            row.base_score == pytest.approx(expected_score, rel=1e-10)
            and -math.inf < row.score < 0
        )
    assert score_documents(df.limit(0), model).collect() == []


@pytest.mark.parametrize("n_tokens", [2, 16, 17, 700])
def test_next_token_probabilities_sum_to_one(n_tokens):
    rng = np.random.default_rng(0)
    tree = ClassTree.of(rng.zipf(1.5, n_tokens).astype(float))
    weights = rng.normal(size=(len(TEMPLATES), BRANCHING_FACTOR, 64)).astype(np.float32)
    token_ids = np.array([[1, 0, token] for token in range(n_tokens)])
    probs = 10 ** Scorer(tree, weights).log10_chances(
        token_ids.ravel(), np.arange(n_tokens + 1) * 3
    )
    assert probs[2::3].sum() == pytest.approx(1, abs=1e-5)
    assert probs[::3] == pytest.approx(probs[0], rel=1e-5)


def test_learns_dependency_two_words_back(spark):
    rng = random.Random(0)
    texts = [f"open{n % 9} {rng.randrange(20)} close{n % 9}" for n in range(6000)]
    model = train_language_model(
        documents(spark, texts, partitions=6), SMALL_MODEL_SETTINGS
    )
    rows_by_id = collect_by_doc_id(
        score_documents(
            documents(spark, ["open3 new close3", "open3 new close4"]), model
        )
    )
    assert rows_by_id[0].score > rows_by_id[1].score + 0.7


def test_learns_rare_words_as_context_and_target(spark):
    texts = [f"the the open{n % 9} close{n % 9}" for n in range(6000)]
    model = train_language_model(
        documents(spark, texts), replace(SMALL_MODEL_SETTINGS, common_words=1)
    )
    eval_texts = [f"the the open{a} close{b}" for a, b in [(3, 3), (4, 3), (3, 4)]]
    rows_by_id = collect_by_doc_id(score_documents(documents(spark, eval_texts), model))
    for mismatched in (rows_by_id[1], rows_by_id[2]):
        assert rows_by_id[0].base_score == pytest.approx(mismatched.base_score)
        assert rows_by_id[0].score > mismatched.score + 0.7


def test_common_rare_and_unknown_word_probabilities_sum_to_one(spark, monkeypatch):
    known_words = [f"word{n}" for n in range(60)]
    texts = [
        word for n, word in enumerate(["", *known_words]) for _ in range(1 + n % 7)
    ]
    settings = replace(SMALL_MODEL_SETTINGS, common_words=10, subclass_words=2)
    model = train_language_model(documents(spark, texts), settings)

    eval_texts = ["", "unseen", *known_words]
    monkeypatch.setattr(language_model, "_GROUP_USES", 1)
    rows_by_id = collect_by_doc_id(score_documents(documents(spark, eval_texts), model))
    token_ids, offsets, hashes = model.vocabulary.tokenize(pa.array(eval_texts))
    log_probs = Scorer(model.tree, model.weights).log10_chances(
        token_ids, offsets, hashes
    )
    eos_log_probs = [0, *log_probs[offsets[2:] - 1]]
    first_token_probs = [
        10 ** (rows_by_id[n].score - eos_log_prob)
        for n, eos_log_prob in enumerate(eos_log_probs)
    ]
    assert sum(first_token_probs) == pytest.approx(1, abs=1e-5)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    pdf = document_likelihoods(spark, medium_dir).where("held_out").toPandas()
    assert (pdf.score.sum() - pdf.base_score.sum()) / pdf.n_tokens.sum() > 0.1
