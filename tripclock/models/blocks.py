"""In-memory block format and tree traversal used by tasks during training and scoring.

Each feature value is encoded as a 64-bit *key*: the feature index in the high bits, and the numeric
bin or category hash in the low bits. This needs no category dictionary and supports any cardinality.
Trees are complete and stored in level order. Each split is the inclusive key range that goes right.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tripclock.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

VALUE_BITS = 56
NO_SPLIT = [1, 0]

BLOCK_ROWS = 2**19

# Process this many rows at a time, so intermediate arrays fit in the CPU cache.
_CHUNK_ROWS = 2**15

# A block is (features, columns), where each column has one code per row. A feature is its column
# index, its sorted distinct keys and, for a bundled column, a mapping from code to key index.
Feature = tuple[int, np.ndarray, np.ndarray | None]
Block = tuple[list[Feature], list[np.ndarray]]

_MIN_ROWS_PER_SHARED_CODE = 64


def encode(columns: Iterable[pa.Array], edges: Sequence[np.ndarray]) -> Block:
    """Encode numeric columns (binned by ``edges``), then hashed categorical columns, as a block."""
    features, codes = [], []
    for feature, column in enumerate(columns):
        values = column.to_numpy(zero_copy_only=False)
        if feature < len(edges):
            distinct, indices = _factorise(np.searchsorted(edges[feature], values))
        else:
            distinct, indices = np.unique(
                values & (2**VALUE_BITS - 1), return_inverse=True
            )
        features.append((feature, distinct + (feature << VALUE_BITS), None))
        codes.append(_downcast(indices))
    return features, codes


def bundle_features(block: Block) -> Block:
    """Losslessly bundle features with low joint cardinality into shared columns.

    Date parts, for example, can then be sent to a task and counted as a single column.
    """
    features, codes = block
    columns, bundles = [], []
    for feature, keys, _ in sorted(features, key=lambda entry: -len(entry[1])):
        n_keys, merge_costs = len(keys), {}
        for i, column in enumerate(columns):
            n_codes = int(column.max()) + 1
            max_codes = len(column) // _MIN_ROWS_PER_SHARED_CODE
            if n_codes <= max_codes and n_codes * n_keys <= len(column):
                n_pairs = np.count_nonzero(
                    np.bincount(column * np.intp(n_keys) + codes[feature])
                )
                merge_costs |= {i: n_pairs - n_codes} if n_pairs <= max_codes else {}
        if not merge_costs:
            columns.append(codes[feature])
            bundles.append({feature: np.arange(n_keys)})
            continue
        i = min(merge_costs, key=merge_costs.get)
        pairs, pair_codes = _factorise(columns[i] * np.intp(n_keys) + codes[feature])
        columns[i] = _downcast(pair_codes)
        bundles[i] = {
            member: key_indices[pairs // n_keys]
            for member, key_indices in bundles[i].items()
        }
        bundles[i][feature] = pairs % n_keys
    bundled_features = {
        feature: (
            i,
            features[feature][1],
            _downcast(key_indices) if len(bundle) > 1 else None,
        )
        for i, bundle in enumerate(bundles)
        for feature, key_indices in bundle.items()
    }
    return [bundled_features[feature] for feature in sorted(bundled_features)], columns


def _factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices of an array of small non-negative integers."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1).take(values)


def _downcast(places: np.ndarray) -> np.ndarray:
    return places.astype(np.min_scalar_type(places.max(initial=0)))


def select(block: Block, rows: np.ndarray) -> Block:
    return block[0], [column.take(rows) for column in block[1]]


def chunk_slices(rows: int) -> list[slice]:
    return [slice(start, start + _CHUNK_ROWS) for start in range(0, rows, _CHUNK_ROWS)]


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= BLOCK_ROWS:
            yield buffer[:BLOCK_ROWS]
            buffer = buffer[BLOCK_ROWS:]
    if buffer:
        yield buffer


def find_leaf_indices(block: Block, splits: Sequence[Sequence[int]]) -> np.ndarray:
    """Return each row's leaf index, numbered from the left. Each node's rows are held in a bitset."""
    leaf_indices = np.zeros(len(block[1][0]), np.uint8)
    empty_bitset = np.packbits(leaf_indices)
    node_bitsets = [~empty_bitset]
    for depth in range(len(splits).bit_length()):
        level_right_rows = empty_bitset.copy()
        child_bitsets = []
        for node_rows, (low, high) in zip(node_bitsets, splits[2**depth - 1 :]):
            in_range = _key_range_mask(block, low, high)
            right_rows = (
                empty_bitset if in_range is None else node_rows & np.packbits(in_range)
            )
            level_right_rows |= right_rows
            child_bitsets += node_rows ^ right_rows, right_rows
        leaf_indices += leaf_indices + np.unpackbits(
            level_right_rows, count=len(leaf_indices)
        )
        node_bitsets = child_bitsets
    return leaf_indices


def _key_range_mask(block: Block, low: int, high: int) -> np.ndarray | None:
    """Return a mask of rows with a key in ``[low, high]``, or None if the block has no such key."""
    column_index, keys, key_indices = block[0][low >> VALUE_BITS]
    codes, (start, end) = (
        block[1][column_index],
        keys.searchsorted((low, high + 1)).tolist(),
    )
    if start >= end:
        return None
    if key_indices is not None:
        code_mask = key_indices - start < end - start
        matching_codes = np.flatnonzero(code_mask)
        start = int(matching_codes[0])
        end = int(matching_codes[-1]) + 1
        if end - start > len(matching_codes):
            return code_mask.take(codes)
    return (codes - start if start else codes) < end - start


def update_residuals(
    block: Block, residuals: np.ndarray, trees: Iterable[dict]
) -> np.ndarray:
    """Return the residuals after subtracting the predictions of ``trees``."""
    updated = np.empty_like(residuals)
    for tree in trees:
        leaf_values = np.array(tree["values"])
        leaf_indices = find_leaf_indices(block, tree["splits"])
        for chunk in chunk_slices(len(leaf_indices)):
            np.subtract(
                residuals[chunk],
                leaf_values.take(leaf_indices[chunk]),
                out=updated[chunk],
            )
        residuals = updated
    return residuals
