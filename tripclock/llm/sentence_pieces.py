"""Encoding and decoding for SentencePiece BPE models, using dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text. Each prefix of a text therefore has exactly one last token that is compatible with the
last token of the preceding prefix. An Aho-Corasick automaton finds the pieces ending at each
position, the compatible one is stored in a table, and the ids are recovered by backtracking, all in
linear time. The ``sentencepiece`` library is used only to load the vocabulary.
"""

import codecs
from functools import cached_property
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripclock.llm.execution import CachedBroadcast
from tripclock.llm.tokenizing import ID_TYPE, WordCache
from tripclock.llm.words import (
    Words,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    to_struct_array,
)

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 1 << 20
_NORMALISER_PROBE = "  Ａﬁ A\té  "


class PieceCodec:
    """Codec for BPE models with byte fallback whose only normalisation is to prepend a space.

    Raises ``ValueError`` for any other kind of model.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.end_id = model.eos_id()
        self._unknown_id = model.unk_id()
        self._scores: dict[str, float] = {}
        self._packed_ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._surfaces: list[bytes] = []
        for token_id in range(len(model)):
            self._learn(model, token_id)
        self._is_byte = np.array(
            [model.is_byte(token_id) for token_id in range(len(model))]
        )
        self._memory = WordCache()
        self._compatible: dict[tuple[str, str], bool] = {}

        expected = f" {_NORMALISER_PROBE}".replace(" ", SPACE_MARK)
        if (
            len(self._byte_ids) != 256
            or model.normalize(_NORMALISER_PROBE) != expected
            or not all(score.is_integer() for score in self._scores.values())
            or any(" " in piece.lstrip(" ") for piece in self._scores)
        ):
            raise ValueError(
                f"{model_file} is not a word-wise BPE model with byte fallback"
            )

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        ids, offsets = self._memory.encode(
            _split_segments(texts),
            lambda segments: list(map(self._encode_segment, segments)),
        )
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.end_id).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("An id lies outside the vocabulary")
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = [self._decode_one(ids[start:end]) for start, end in pairwise(offsets)]
        return pa.array(texts, pa.string())

    def _learn(self, model: SentencePieceProcessor, token_id: int) -> None:
        piece = model.id_to_piece(token_id).replace(SPACE_MARK, " ")
        packed_id = np.array(token_id, ID_TYPE).tobytes()
        if model.is_byte(token_id):
            byte_value = int(piece[1:-1], 16)
            self._byte_ids[byte_value] = packed_id
            self._surfaces.append(bytes([byte_value]))
        elif model.is_control(token_id) or model.is_unknown(token_id):
            self._surfaces.append(model.decode([token_id]).encode())
        else:
            self._scores[piece] = model.get_score(token_id)
            self._packed_ids[piece] = packed_id
            self._surfaces.append(piece.encode())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._scores:
            if len(piece) > 1:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _surface_table(self) -> pa.Array:
        return pa.array(self._surfaces, pa.large_binary())

    def _encode_segment(self, segment: str) -> bytes:
        # last_token[i] is the last token of the prefix ending at i: the character at i, unless a
        # longer piece is compatible. last_token[-1] is a sentinel for the empty prefix.
        last_token = [*segment, ""]
        get_cached = self._compatible.get
        for end, piece in self._automaton.iter(segment):
            pair = last_token[end - len(piece)], piece
            is_compatible = get_cached(pair)
            if is_compatible or is_compatible is None and self._test_pair(*pair):
                last_token[end] = piece

        ids, end = [], len(segment) - 1
        while end >= 0:
            token = last_token[end]
            ids.append(self._packed_ids.get(token) or self._spell_in_bytes(token))
            end -= len(token)
        return b"".join(reversed(ids))

    def _spell_in_bytes(self, character: str) -> bytes:
        return b"".join(map(self._byte_ids.get, character.encode()))

    def _test_pair(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to two tokens' characters reproduces the same tokens.

        The highest-scoring merge is applied first, with ties broken by leftmost position.
        """
        symbols, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            i = min(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        if len(self._compatible) > _PAIR_CACHE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left, right] = symbols == (
            [left, right] if left else [right]
        )
        return is_compatible

    def _decode_one(self, ids: np.ndarray) -> str:
        _, offsets, data = self._surface_table.take(ids).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        if not offsets[-1]:
            return ""
        # Tokens with no surface form, such as EOS, may split the bytes of a single character.
        first, last = np.searchsorted(offsets, [1, offsets[-1]]) - 1
        try:
            has_empty_token = not np.diff(offsets[first : last + 2]).all()
            text = (
                self._decode_runs(ids)
                if has_empty_token
                else str(data[: offsets[-1]], "utf-8")
            )
        except UnicodeDecodeError:
            text = self._decode_runs(ids)
        starts_with_piece = (
            not self._is_byte[ids[first]] and ids[first] != self._unknown_id
        )
        return text.removeprefix(" ") if starts_with_piece else text

    def _decode_runs(self, ids: np.ndarray) -> str:
        """Decode each byte-token run separately, emitting one U+FFFD per invalid byte."""
        codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))
        runs = (run for _, run in groupby(ids.tolist(), self._is_byte.__getitem__))
        run_bytes = (
            b"".join(self._surfaces[token_id] for token_id in run) for run in runs
        )
        return "".join(run.decode(errors="replace_each_byte") for run in run_bytes)


def encode_pieces(
    documents: DataFrame, model_file: str, text_col: str = "text", add_end: bool = True
) -> DataFrame:
    """Add or replace ``ids``: each full text's token ids, matching SentencePiece without sampling.

    A null or empty text has no tokens other than EOS. Rows are encoded independently, so duplicate
    rows, empty tables and all other columns pass through. Ties between merges go to the leftmost.
    """
    codec = CachedBroadcast(documents.sparkSession, PieceCodec(model_file))
    ids = map_texts(
        text_col, lambda texts: codec.value.encode(texts, add_end), "array<int>"
    )
    return documents.withColumn("ids", ids)


def decode_pieces(
    encoded: DataFrame, model_file: str, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from the token ids, matching SentencePiece.

    A null list decodes to an empty string, and a null id is treated as EOS, which produces no text.
    An out-of-vocabulary id raises an error.
    """
    codec = CachedBroadcast(encoded.sparkSession, PieceCodec(model_file))

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))


def round_trip(
    documents: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Apply the equivalent of ``encode_pieces`` with EOS, then ``decode_pieces``, in one worker."""
    codec = CachedBroadcast(documents.sparkSession, PieceCodec(model_file))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts, add_end=True)
        return to_struct_array(ids=ids, decoded=codec.value.decode(ids))

    result = map_texts(
        text_col, encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _split_segments(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text and split before every run of spaces.

    No piece contains a space after a non-space character, so no merge crosses these boundaries.
    """
    normalised = pc.replace_substring(texts, SPACE_MARK, " ")
    normalised = pc.if_else(
        pc.equal(texts, ""), normalised, pc.binary_replace_slice(normalised, 0, 0, " ")
    )
    _, text_offsets, data = normalised.buffers()
    data = data or pa.py_buffer(b"")
    text_offsets = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
    is_space = np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" ")
    is_boundary = np.append(is_space, True)
    is_boundary[1:] &= ~is_space
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return Words.encode(segments, np.searchsorted(boundaries, text_offsets))
