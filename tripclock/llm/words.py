"""Split text into words, using Spark expressions or NumPy arrays within a task.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

_CHUNK_BYTES = 2 << 20


def split_words(text_col: Column) -> Column:
    """Split text into an array of words. Null text produces an empty array."""
    return F.array_remove(F.split(F.coalesce(text_col, F.lit("")), SPACE), "")


def map_texts(
    text_col: Column | str, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply an Arrow function to a text column in chunks of a few megabytes, keeping texts whole.

    Nulls are passed as empty strings and invalid UTF-8 as replacement characters.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in iter_chunks(texts)])

    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_col))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of a few megabytes. Texts are never split; nulls become empty."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield pa.concat_arrays([texts[start:end]]).cast(pa.large_string()).fill_null("")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Expensive operations run once per vocabulary entry, and the results are looked up by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = cls.encode(
            word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)
        )
        # Arrow emits an empty word when a text is empty or has leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            encoded.codes == encoded.vocabulary.index("").as_py()
        )
        offsets = encoded.offsets - np.searchsorted(empty_indices, encoded.offsets)
        return cls(encoded.vocabulary, np.delete(encoded.codes, empty_indices), offsets)

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def strings(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per vocabulary entry) over the words of each text."""
        return segment_sums(values[self.codes], self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, using Fibonacci hashing and an xorshift."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
