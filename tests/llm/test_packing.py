import bisect
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tripclock.llm.packing import assemble_sequences, split_into_pieces, pack_best_fit
from tripclock.llm.queries import WORD_TOKENIZER, build_packing_plan
from tripclock.llm.tokenizing import tokenizer_path
from tripclock.operators.frames import create_small_frame

RNG = np.random.default_rng(0)
LENGTH_DISTRIBUTIONS = {
    "long tail": RNG.lognormal(6.3, 1, 20_000).clip(1, 4096),
    "no short ones": RNG.lognormal(5.8, 0.35, 20_000),
    "uniform": RNG.integers(1, 4097, 3000),
    "a third alike": [*RNG.integers(1, 900, 4000), *[1] * 1000, *[1366] * 2500],
    "few": RNG.integers(1, 128, 40),
}


def make_pieces_df(spark, lengths):
    rows = [
        (doc_id, 0, length and int(length)) for doc_id, length in enumerate(lengths)
    ]
    return create_small_frame(spark, rows, "doc_id long, piece int, length long")


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(plan_pdf, capacity):
    sorted_pdf = plan_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pdf.offset + sorted_pdf.length
    ).all() and end_offsets.max() <= capacity
    assert sorted_pdf.sequence_id.nunique() == sorted_pdf.sequence_id.max() + 1
    return sorted_pdf.sequence_id.nunique()


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_matches_sequential_best_fit(spark, shape):
    plan_pdf = pack_best_fit(
        make_pieces_df(spark, LENGTH_DISTRIBUTIONS[shape]), 4096
    ).toPandas()
    assert sorted(plan_pdf.doc_id) == list(range(len(LENGTH_DISTRIBUTIONS[shape])))
    assert count_sequences(plan_pdf, 4096) <= 1.002 * sequential_best_fit(
        plan_pdf.length, 4096
    )


def test_packing_is_invariant_to_partitioning(spark):
    pieces_df = make_pieces_df(spark, np.random.default_rng(1).integers(1, 9, 300))
    pieces_df = with_conflicting_columns(
        pieces_df.union(pieces_df), "offset", "kind", "size", "level"
    )
    expected_df = pack_best_fit(pieces_df, 8)
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        assert sorted(pack_best_fit(pieces_df.repartition(5), 8).collect()) == sorted(
            expected_df.collect()
        )
    finally:
        spark.conf.unset(conf_key)
    assert expected_df.count() == 600 and count_sequences(expected_df.toPandas(), 8)


def test_splits_only_long_documents_and_preserves_token_ids(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, prose(0, 9000)]
    tokenizer = Tokenizer.from_file(path)
    df = documents(spark, texts)
    encoded_docs = [
        np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for t in texts
    ]
    expected = {
        (doc_id, start // 4096, start): token_ids[start : start + 4096].tobytes()
        for doc_id, token_ids in enumerate(encoded_docs)
        for start in range(0, len(token_ids), 4096)
    }
    plan_df = build_packing_plan(with_conflicting_columns(df, "piece", "ids", "length"))
    sequences = dict(
        assemble_sequences(split_into_pieces(df, path, 4096, 1), plan_df)[
            "sequence_id", "ids"
        ].collect()
    )
    assert sorted(row[:3] for row in plan_df.collect()) == sorted(expected)
    for row in plan_df.collect():
        piece_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert piece_bytes == expected[row[:3]] and row.ids_crc32 == zlib.crc32(
            piece_bytes
        )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_best_fit(make_pieces_df(spark, [3, length]), 8)


def test_handles_empty_input(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []
