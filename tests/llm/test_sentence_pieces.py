from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import read_arrow
from tripclock.llm.queries import PIECE_MODEL, sentence_piece_digests
from tripclock.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tripclock.llm.tokenizing import tokenizer_path

REPEATED_CHARS = st.builds(
    str.__mul__, st.sampled_from(" ▁-=.*ae\n0"), st.integers(1, 40)
)
TEXTS = st.lists(REPEATED_CHARS | st.text(max_size=6) | st.text("etaoinsh ")).map(
    "".join
)
IDS = st.lists(
    st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 2, 35, 28_705])
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=300)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(tokenizer_path(PIECE_MODEL))


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=1))
def test_encode_matches_sentencepiece(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.large_string()), add_end=False)
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_on_space_runs_with_tied_merges(codec, library):
    texts = [f"{affix}{' ' * n}{affix}" for n in range(100) for affix in ("", "the")]
    encoded = codec.encode(pa.array(texts, pa.large_string()), add_end=False)
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


@HYPOTHESIS_SETTINGS
@given(IDS)
def test_decode_matches_sentencepiece(codec, library, ids):
    decoded = codec.decode(pa.array([ids, None, [None]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids), "", ""]


def test_round_trip_matches_sentencepiece_on_edge_case_texts(spark, library):
    path = tokenizer_path(PIECE_MODEL)
    texts = EDGE_CASE_TEXTS * 2 + [prose(0, 60_000).replace(" ", "")]
    df = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    for doc_id, row in collect_by_doc_id(
        decode_pieces(encode_pieces(df, path), path)
    ).items():
        assert row.ids == library.encode(texts[doc_id] or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )


def test_sample_document_digests_match_sentencepiece(spark, small_dir, library):
    rows_by_id = collect_by_doc_id(sentence_piece_digests(spark, small_dir))
    for row in read_arrow(small_dir, "documents").to_pylist():
        ids = library.encode(row["text"], add_eos=True)
        digests = (
            sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, ids)), library.decode(ids))
        )
        assert rows_by_id[row["doc_id"]][1:] == (len(ids), *digests)
