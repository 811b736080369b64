import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tripclock.llm.queries import WORD_TOKENIZER
from tripclock.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tripclock.llm.tokenizing import TextEncoder, tokenizer_path

FRAGMENTS = st.sampled_from(
    [*"aB é'sß.,-!<|> \n\u00a0\u0301Σ1×", "<|endoftext|>"]
) | st.text(max_size=3)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = TextEncoder(tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))

    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )

    assert_ids_match(EDGE_CASE_TEXTS[1:])
    texts_strategy = st.lists(st.lists(FRAGMENTS).map("".join))
    settings(deadline=None, database=None, max_examples=300)(
        given(texts_strategy)(assert_ids_match)
    )()


def test_histogram_statistics_match_raw_token_counts(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    texts = EDGE_CASE_TEXTS * 2 + [
        prose(n, n) for n in (3, 3, 2500, 3000, 9000, 200_000)
    ]
    reference = Tokenizer.from_file(path)
    lengths = sorted(
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    )
    histogram = length_histogram(
        with_conflicting_columns(documents(spark, texts), "n_tokens"), path
    )

    def expected_totals(limit):
        return sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths)

    rows = histogram.collect()
    assert sorted(row.n_tokens for row in rows for _ in range(row.n_docs)) == lengths
    for row in rows:
        assert (row.docs_longer, row.truncated_tokens) == expected_totals(row.n_tokens)
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.quantile == pytest.approx(1 - row.docs_longer / len(lengths))
    limits = [0, 1, 7, 4096, 10**7]
    probabilities = [0.01, 0.5, 0.9, 1.0]
    assert truncated_totals(histogram, limits).collect() == [
        (n, *expected_totals(n)) for n in limits
    ]
    quantiles = [(q, lengths[math.ceil(q * len(lengths)) - 1]) for q in probabilities]
    assert length_quantiles(histogram, probabilities).collect() == quantiles


def test_histogram_handles_empty_table(spark):
    histogram = length_histogram(documents(spark, []), tokenizer_path(WORD_TOKENIZER))
    assert histogram.collect() == []
    assert truncated_totals(histogram, [8]).collect() == [(8, 0, 0)]
    assert length_quantiles(histogram, [0.5]).collect() == [(0.5, None)]
