"""Word shingling: represent each text as a set of 64-bit shingle hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tripclock.llm.words import (
    Words,
    to_list_array,
    map_texts,
    mix_hashes,
    sizes_to_offsets,
    segment_sums,
    to_struct_array,
)

_SLICES = 256


def shingle_set(
    text_col: Column | str, shingle_size: int, sample_fraction: float = 1.0
) -> Column:
    """Return a struct of the set's hash (``set_key``), its size (``n_shingles``) and ``shingles``.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text with no words yields the empty set. If ``sample_fraction`` is below 1, ``shingles``
    contains only the hashes in that fraction of the hash space, which is the same for all texts.
    """

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = _distinct_shingles(texts, shingle_size)
        sampled = np.flatnonzero(shingles.astype(np.uint8) < sample_fraction * _SLICES)
        return to_struct_array(
            set_key=segment_sums(mix_hashes(shingles).view(np.int64), offsets),
            n_shingles=np.diff(offsets),
            shingles=to_list_array(
                shingles[sampled].view(np.int64), np.searchsorted(sampled, offsets)
            ),
        )

    return map_texts(
        text_col,
        build_shingle_sets,
        "struct<set_key: long, n_shingles: long, shingles: array<long>>",
    )


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text fills one shingle and no shingle spans two texts.
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.offsets[1:], shingle_size), 0
    )
    window_hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for offset in range(shingle_size):
        window_hashes = mix_hashes(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )

    sets = []
    for i, (first, end) in enumerate(pairwise(words.offsets.tolist())):
        start = first + i * shingle_size
        count = max(end - first - shingle_size + 1, min(end - first, 1))
        hashes = np.sort(window_hashes[start : start + count])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return np.concatenate([window_hashes[:0], *sets]), sizes_to_offsets(
        list(map(len, sets))
    )
