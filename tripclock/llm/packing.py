"""Best-fit bin packing of documents into training sequences, in bulk-synchronous sweeps.

A document is split only if it exceeds the sequence length, as in Ding et al., "Fewer Truncations
Improve Language Modeling" (2024). The pieces are then placed by repeating three distributed steps:

1. Range-partition and sort the pending pieces together with the gaps (the remaining capacity of
   each open sequence), in descending order of size.
2. Match pieces to gaps like parentheses, using a prefix sum of +1 per gap and -1 per piece. Each
   piece gets its successor: the smallest gap that fits it and was not assigned to a higher-ranked
   piece.
3. Shrink each gap by the pieces assigned to it, and open new sequences for the longest pieces that
   cannot fit.

The maximum pending length decreases geometrically, so the number of sweeps depends on the capacity
rather than the corpus size. Only per-partition and per-length counts are collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.llm.execution import CachedBroadcast, checkpoint_and_free_shuffles
from tripclock.llm.tokenizing import TextEncoder
from tripclock.llm.words import to_list_array, map_texts, sizes_to_offsets
from tripclock.operators.frames import union_all

_GAP, _WAITING, _PLACED = 1, -1, 0
_ID_BYTES = 4
_TINY_SHARE = 0.01


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and ``eos_id`` is appended, so a null or empty text yields one
    token. Every piece except a document's last has ``capacity`` tokens. ``ids`` holds little-endian
    uint32 token ids. Each input row is a separate document, even if its id is null or duplicated.
    """
    encoder = CachedBroadcast(documents.sparkSession, TextEncoder(tokenizer_file))

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        piece_offsets = sizes_to_offsets(piece_counts)
        piece_indices = np.arange(piece_offsets[-1]) - np.repeat(
            piece_offsets[:-1], piece_counts
        )
        bounds = np.append(
            np.repeat(offsets[:-1], piece_counts) + piece_indices * capacity, len(ids)
        )
        buffers = [None, pa.py_buffer(bounds * _ID_BYTES), pa.py_buffer(ids)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_indices), buffers)
        return to_list_array(pieces.cast(pa.binary()), piece_offsets)

    pieces = F.posexplode_outer(
        map_texts(text_col, tokenize_and_split, "array<binary>")
    ).alias("piece", "ids")
    return documents.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"octet_length(ids) DIV {_ID_BYTES}").alias("length"),
        "ids",
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add or replace ``sequence_id`` (0-based) and ``offset`` (contiguous from 0) for every row.

    Ties on ``length`` are broken by the ``order_by`` columns, so the result is independent of the
    partitioning. Duplicate rows are placed separately, and empty input yields empty output. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``. Every sweep shuffles all
    columns, so drop large ones first and join them back with ``assemble_sequences``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    state = checkpoint_and_free_shuffles(
        pieces.select(*_state_columns(_WAITING, F.col("length"), piece=F.struct("*")))
    )
    sizes = _Sizes.of(state)
    if not all(size is not None and 0 < size <= capacity for size in sizes.waiting):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    states, n_sequences = [state], 0
    while sizes.waiting:
        candidates = _build_candidates(state, sizes)
        updated_state = checkpoint_and_free_shuffles(
            _update_gaps(_match_pieces_to_gaps(_sweep(candidates, order_by)), capacity)
        )
        state, sizes, n_sequences = _open_sequences(
            updated_state, capacity, n_sequences
        )
        states.append(state)
    placed = union_all(states).filter(F.col("kind") == _PLACED)
    return placed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the pieces' ``doc_ids`` and ``offsets`` per sequence.

    This is the only step that shuffles tokens. ``doc_id`` must uniquely identify a document.
    """
    join_keys = ["doc_id", "piece"]
    placed = pieces.select(*join_keys, "ids").join(
        placements.select(*join_keys, "sequence_id", "offset"), join_keys
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


@dataclass(frozen=True)
class _Sizes:
    """Size histograms of pending pieces and gaps, with at most ``2 * capacity`` entries in all."""

    waiting: dict[int, int]
    gaps: dict[int, int]

    @classmethod
    def of(cls, state: DataFrame) -> "_Sizes":
        counts = (
            state.filter(F.col("kind") != _PLACED)
            .groupBy("kind", "size")
            .count()
            .collect()
        )
        pending = {size: count for kind, size, count in counts if kind == _WAITING}
        return cls(
            pending, {size: count for kind, size, count in counts if kind == _GAP}
        )

    def offers_needed(self) -> int:
        """Return the maximum candidates needed per gap, limiting fan-out for a few tiny pieces."""
        longest, n_pending, fanout = max(self.waiting), sum(self.waiting.values()), 1
        while fanout * longest < max(self.gaps, default=0):
            if (
                sum(min(fanout, size // longest) * n for size, n in self.gaps.items())
                >= n_pending
            ):
                break
            fanout *= 2
        return fanout

    def without_room(self, capacity: int) -> int:
        """Count the longest pieces that fit neither existing gaps nor the gaps they would create.

        Significantly shorter pieces are deferred to the next sweep. Without tiny pieces to fill the
        leftover space, a tight fit matters more, so a narrower range of lengths is considered.
        """
        longest = max(self.waiting, default=0)
        shortest = min(self.waiting, default=0)
        cutoff = (
            longest // 2 if shortest <= _TINY_SHARE * capacity else longest * 3 // 4
        )
        gaps = Counter(self.gaps)
        for size, count in self.waiting.items():
            if size > cutoff:
                gaps[capacity % size] += count // (capacity // size)
        lengths = range(max([longest, *gaps]), cutoff, -1)
        net_demand = [
            size * (self.waiting.get(size, 0) - gaps[size]) for size in lengths
        ]
        excess = int(np.cumsum(net_demand).max(initial=0))
        count = 0
        for size in lengths:
            n_selected = min(self.waiting.get(size, 0), max(0, -(-excess // size)))
            count = count + n_selected
            excess = excess - n_selected * size
        return count


def _state_columns(
    kind: int | Column,
    size: Column,
    piece: Column | None = None,
    sequence_id: Column | None = None,
    offset: Column | None = None,
    rank: Column | None = None,
) -> list[Column]:
    """Build a state row's columns: a gap starting at ``offset``, or a pending or placed piece."""
    fields = {"size": size, "sequence_id": sequence_id, "offset": offset, "rank": rank}
    long_cols = (
        F.lit(value).cast("long").alias(name) for name, value in fields.items()
    )
    return [F.lit(kind).alias("kind"), F.lit(piece).alias("piece"), *long_cols]


def _build_candidates(state: DataFrame, sizes: _Sizes) -> DataFrame:
    """Return the pending pieces, plus each usable gap repeated once per longest piece it can hold.

    Each later candidate for a gap is sized to the space guaranteed to remain after earlier ones.
    """
    size = F.col("size")
    is_gap = F.col("kind") == _GAP
    longest = max(sizes.waiting)
    eligible = state.filter(
        (F.col("kind") == _WAITING) | (is_gap & (size >= min(sizes.waiting)))
    )
    min_size = F.greatest(size - (sizes.offers_needed() - 1) * longest, F.lit(longest))
    candidate_sizes = F.sequence(
        size, F.least(size, min_size), F.lit(-longest).cast("long")
    )
    return eligible.withColumn("size", F.explode(candidate_sizes))


def _sweep(candidates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``level``: the running count of gaps minus pieces, after a gap and before a piece."""
    sort_keys = [
        F.desc("size"),
        F.desc("kind"),
        "sequence_id",
        *(F.col("piece")[key] for key in order_by),
    ]
    sorted_df = candidates.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df = checkpoint_and_free_shuffles(sorted_df).withColumn(
        "range", F.spark_partition_id()
    )
    partition_sums = dict(sorted_df.groupBy("range").sum("kind").collect())
    partition_offsets = sizes_to_offsets(
        [partition_sums.get(i, 0) for i in range(max(partition_sums) + 1)]
    )

    def add_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            deltas = batch["kind"].to_numpy()
            depths = running_total + np.cumsum(deltas, dtype=np.int64)
            running_total += int(deltas.sum())
            levels = (
                partition_offsets[batch["range"].to_numpy()]
                + depths
                + (deltas == _WAITING)
            )
            yield batch.append_column("level", pa.array(levels))

    return sorted_df.mapInArrow(
        add_levels, sorted_df.withColumn("level", F.col("size")).schema
    )


def _match_pieces_to_gaps(candidates: DataFrame) -> DataFrame:
    """Match each piece to the immediately preceding gap at the same level.

    The running count crosses a level at most twice per size, which bounds the window partitions.
    Each unmatched piece takes the count to a new minimum, so its level also gives its rank among
    unmatched pieces.
    """
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), F.desc("kind"))
    is_gap = F.col("kind") == _GAP
    gap_cols = {
        name: F.when(is_gap, F.col(name)).otherwise(F.lag(name).over(level_window))
        for name in ("sequence_id", "offset")
    }
    return candidates.withColumns(gap_cols | {"rank": -F.col("level")})


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Place matched pieces at contiguous offsets and keep one remaining gap per sequence."""
    is_unmatched = F.isnull("sequence_id")
    is_gap = F.col("kind") == _GAP
    sequence_window = Window.partitionBy(F.coalesce("sequence_id", -1 - F.col("rank")))
    sequence_window = sequence_window.orderBy("kind", F.desc("size"), "rank")
    preceding = sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("offset") + F.zeroifnull(
        F.sum(F.when(~is_gap, F.col("size"))).over(preceding)
    )
    df = matched.withColumns(
        {"offset": offset, "is_last": F.isnull(F.lead("kind").over(sequence_window))}
    )
    return df.filter(~is_gap | F.col("is_last")).select(
        *_state_columns(
            F.when(is_gap | is_unmatched, F.col("kind")).otherwise(_PLACED),
            F.when(is_gap, capacity - F.col("offset")).otherwise(F.col("size")),
            *map(F.col, ("piece", "sequence_id", "offset", "rank")),
        )
    )


def _open_sequences(
    state: DataFrame, capacity: int, first_id: int
) -> tuple[DataFrame, _Sizes, int]:
    """Open new sequences for the pieces that cannot fit, filling each with consecutive ranks.

    Each sequence takes ``capacity // size`` pieces, where ``size`` is the length of its first
    piece. Returns the new state, the sizes still pending and the next unused sequence id.
    """
    sizes, rank = _Sizes.of(state), F.col("rank")
    n_overflow = sizes.without_room(capacity)
    n_assigned = 0
    n_ranked = 0
    next_id = first_id
    run_starts, pending = {}, {}
    for size, count in sorted(sizes.waiting.items(), reverse=True):
        n_ranked, per_sequence = n_ranked + count, capacity // size
        new_sequences = max(
            0, -(-(min(n_ranked, n_overflow) - n_assigned) // per_sequence)
        )
        if new_sequences:
            run_starts.setdefault(per_sequence, (n_assigned, next_id))
            n_assigned = n_assigned + new_sequences * per_sequence
            next_id = next_id + new_sequences
        if n_ranked > n_assigned:
            pending[size] = min(count, n_ranked - n_assigned)
    if not run_starts:
        return state, sizes, first_id

    when_clauses = (
        f"WHEN rank >= {start_rank} THEN {start_id} + (rank - {start_rank}) DIV {per_sequence}"
        for per_sequence, (start_rank, start_id) in reversed(run_starts.items())
    )
    in_new_sequence = (F.col("kind") == _WAITING) & (rank < n_assigned)
    sequence_window = Window.partitionBy("sequence_id").orderBy("rank")
    df = (
        state.filter(in_new_sequence)
        .withColumn("sequence_id", F.expr(f"CASE {' '.join(when_clauses)} END"))
        .withColumn("end", F.sum("size").over(sequence_window))
        .withColumn("is_last", F.isnull(F.lead("rank").over(sequence_window)))
    )
    size = F.col("size")
    sequence_id = F.col("sequence_id")
    end = F.col("end")
    placed = F.struct(
        *_state_columns(_PLACED, size, F.col("piece"), sequence_id, end - size)
    )
    gap = F.when(
        F.col("is_last"),
        F.struct(*_state_columns(_GAP, capacity - end, None, sequence_id, end)),
    )
    new_sequences = checkpoint_and_free_shuffles(
        df.select(F.inline(F.array_compact(F.array(placed, gap))))
    )
    return (
        state.filter(~in_new_sequence).unionByName(new_sequences),
        _Sizes(pending, {}),
        next_id,
    )
