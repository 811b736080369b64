"""Encode text as token ids, using tokenizers in the JSON format of the ``tokenizers`` library."""

import os
import re
import string
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripclock.llm.words import Words, sizes_to_offsets

ID_TYPE = np.dtype("<i4")

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 40

# A simple word is a run of Latin-1 letters followed by up to four punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = string.punctuation.replace("'", "")
_SIMPLE_WORD_PATTERN = re.compile(
    f"([{_LETTERS}]*+)([{re.escape(_PUNCTUATION)}]{{0,4}})"
)
_PROBE = (
    f" It's  a\tProbe:\n\n12 {_LETTERS}\r\n\x0bend\x0c. aB{'. aB'.join(_PUNCTUATION)}."
)


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Give the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


class WordCache:
    """Caches the token ids of recently seen short words to avoid re-encoding frequent ones."""

    def __init__(self):
        self._known: dict[str, bytes] = {}

    def encode(
        self, words: Words, encode_uncached: Callable[[list[str]], list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        vocabulary = words.strings()
        packed_ids = list(map(self._known.get, vocabulary))
        misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            misses, encode_uncached([vocabulary[i] for i in misses]), strict=True
        ):
            packed_ids[i] = ids
            if len(vocabulary[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[vocabulary[i]] = ids

        _, offsets_buffer, data_buffer = (
            pa.array(packed_ids, pa.large_binary()).take(words.codes).buffers()
        )
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[words.offsets] // ID_TYPE.itemsize
        )
        return np.frombuffer(data_buffer or b"", ID_TYPE, offsets[-1]), offsets


class TextEncoder:
    """Encodes full texts, matching the library's output with ``add_special_tokens=False``.

    The tokenizer file is read at construction, so executors do not need a copy. If the tokenizer
    ignores whitespace between words, only uncached words are encoded, and simple words go directly
    to the subword model. Both fast paths are enabled only if they encode a probe text correctly.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memory = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._ignores_spacing:
            return self._memory.encode(Words.split(texts), self._encode_words)
        id_arrays = [self._encode_whole(text) for text in texts.to_pylist()]
        return np.concatenate([np.empty(0, ID_TYPE), *id_arrays]), sizes_to_offsets(
            list(map(len, id_arrays))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            len(token.content.split()) != 1
            or _SIMPLE_WORD_PATTERN.fullmatch(token.content)
            for token in added_tokens
        ):
            return False
        return self._encode_whole(_PROBE).tobytes() == b"".join(
            self._encode_words(_PROBE.split())
        )

    @cached_property
    def _letter_forms(self) -> list[str]:
        """The normalized, pre-tokenized form of each Latin-1 character, indexed by code point."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(letter: str) -> str:
            letter = normalizer.normalize_str(letter) if normalizer else letter
            return (
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
                if pre_tokenizer
                else letter
            )

        return [preprocess(chr(code_point)) for code_point in range(256)]

    @cached_property
    def _encode_marks(self) -> Callable[[str], bytes]:
        return lru_cache(4096)(
            lambda punctuation: self._encode_whole(punctuation).tobytes()
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._letter_forms

        def encode_word(word: str) -> bytes:
            if not (word_match := _SIMPLE_WORD_PATTERN.fullmatch(word)):
                return self._encode_whole(word).tobytes()
            ids = [
                token.id
                for token in tokenize(word_match[1].translate(translation_table))
            ]
            return struct.pack(f"<{len(ids)}i", *ids) + self._encode_marks(
                word_match[2]
            )

        return list(map(encode_word, words))
