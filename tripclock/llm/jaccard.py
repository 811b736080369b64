"""Exact Jaccard similarity self-join on shingle sets, using the size-aware heavy-light algorithm.

With shingles sorted by ascending frequency, the prefixes of two similar sets share at least
``subset_size`` shingles. Candidate generation follows Deng, Tao and Li, "Overlap Set Similarity
Joins with Theoretical Guarantees" (2018): small (light) sets enumerate prefix subsets of that size
and join on them, while large (heavy) sets scan inverted lists. The size boundary between the two
is chosen to minimise the estimated cost.

Three lossless optimisations reduce the size of the join and avoid hot keys:

- Sets with too many unique shingles (found in no other set) cannot match and are filtered out.
- Sets that are identical, or differ only in unique shingles, collapse into one weighted *node*.
- Nodes whose prefixes end in the same long inverted list are grouped into *cells* of bounded size.
  The lists index cells, and two cells are compared by matrix multiplication, so document pairs are
  never materialised as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, combinations
from math import factorial, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.llm.components import component_roots
from tripclock.llm.execution import join_lookup, checkpoint_and_free_shuffles
from tripclock.llm.shingles import shingle_set
from tripclock.llm.words import to_list_array, mix_hashes, sizes_to_offsets
from tripclock.operators.frames import union_all
from tripclock.operators.joins import Lookup, semi_join

_CLASS_SHIFT = 57
_SIZE_STEPS_PER_DOUBLING = 4
_MATRIX_ENTRIES = 1 << 21
_SCREEN_MARGIN = 1.5


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Sets are linked if their exact Jaccard similarity >= ``threshold``.

    The tuning settings affect only performance, never the result. ``boundary`` is the minimum size
    of a heavy set, and is chosen from cost estimates if omitted. ``cell_nodes`` and
    ``cell_shingles`` limit the expected size of a cell.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None
    cell_nodes: int = 1024
    cell_shingles: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.subset_size) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return F.call_function(
            "div", size * numerator + (denominator - 1), F.lit(denominator)
        )


def jaccard_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings(), text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the
    other directly linked rows, including exact duplicates. The threshold is inclusive. Null texts
    and texts without words have no links. Each row is matched on its own text, even if its id is
    duplicated, and null ids are ignored when taking the minimum. No other columns are read, and
    empty input gives empty output. Shingles and sets are identified by 64-bit hashes.
    """
    texts = documents.select("doc_id", F.col(text).alias("text"))
    members, candidate_sets = _prefilter_sets(texts, settings)
    profiles = _build_profiles(texts, candidate_sets, settings)
    cells = _build_cells(profiles, settings)
    links = checkpoint_and_free_shuffles(
        _verify_candidates(_candidate_pairs(cells, settings), cells, settings)
    )

    is_empty = F.col("n_shingles") == 0
    return join_lookup(members, _linked_sets(profiles, links), "set_key").select(
        "doc_id",
        "n_shingles",
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.coalesce("component_id", "first_id"))
        .alias("component_id"),
        F.when(is_empty, 0)
        .otherwise(F.coalesce("reached", "copies") - 1)
        .alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings(), text: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Texts without words are always kept. Rows with the same id, including a null id, are treated as
    one document: if any of them is its component's representative, one row per distinct text is
    kept.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    keep_flags = checkpoint_and_free_shuffles(
        jaccard_components(documents, settings, text)
        .groupBy("doc_id")
        .agg(F.max(is_representative).alias("stays"), F.count("*").alias("rows"))
        .filter(~F.col("stays") | (F.col("rows") > 1))
        .drop("rows")
    )
    flagged = Lookup.of(keep_flags, ["doc_id"]).attach(
        documents.select("doc_id", F.struct("*").alias("row"))
    )
    deduplicated = flagged.filter(F.isnull("stays"))
    if not keep_flags.filter("stays").isEmpty():
        duplicate_id_rows = flagged.filter("stays").withColumn(
            "text", F.col("row")[text]
        )
        deduplicated = deduplicated.unionByName(
            duplicate_id_rows.dropDuplicates(["doc_id", "text"]).drop("text")
        )
    return deduplicated.select("row.*")


def choose_cheapest_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Return the cheapest heavy-light size boundary, given (size, subset cost, scan cost) rows."""
    costs = sorted(costs)
    relative_costs = [
        0,
        *accumulate(subset_cost - scan_cost for _, subset_cost, scan_cost in costs),
    ]
    return [0, *(size + 1 for size, _, _ in costs)][
        relative_costs.index(min(relative_costs))
    ]


def _prefilter_sets(
    texts: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their set keys and duplicate counts, and the candidate sets.

    Unique shingles are counted in only part of the hash range. The count is a lower bound, so the
    filter has no false negatives, but it is enough to prune texts that are mostly unique.
    """
    sample_fraction = _SCREEN_MARGIN * (1 - settings.threshold)
    sketch = shingle_set("text", settings.shingle_words, sample_fraction).alias(
        "sketch"
    )
    sketches = checkpoint_and_free_shuffles(
        texts.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    unique_shingles = (
        sketches.select(F.explode("shingles").alias("shingle"), "set_key")
        .groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
        .filter(F.col("set_key") == F.col("other"))
        .select("set_key")
    )
    sets = checkpoint_and_free_shuffles(
        union_all([sketches.drop("shingles"), unique_shingles])
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("n_shingles").alias("copies"),
            F.max("n_shingles").alias("size"),
            F.count_if(F.isnull("n_shingles")).alias("private"),
        )
    )
    size = F.col("size")
    members = sketches.drop("shingles").join(sets.drop("size", "private"), "set_key")
    candidate_sets = sets.filter(
        (size > 0) & (size - F.col("private") >= settings.least_overlap(size))
    )
    return checkpoint_and_free_shuffles(members), candidate_sets.drop("private")


def _build_profiles(
    texts: DataFrame, candidate_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the candidate sets that have enough shared shingles, adding ``node`` and ``tokens``.

    A token is a shared shingle with its frequency class in the high bits, so sorting tokens orders
    them from rare to common.
    """
    representatives = semi_join(
        texts, candidate_sets.select(F.col("first_id").alias("doc_id")).distinct()
    )
    shingled = checkpoint_and_free_shuffles(
        representatives.select(shingle_set("text", settings.shingle_words).alias("set"))
        .select("set.set_key", "set.shingles")
        .dropDuplicates(["set_key"])
    )
    postings = shingled.select("set_key", F.explode("shingles").alias("shingle"))
    frequency_class = F.shiftleft(F.floor(F.log2("count")), _CLASS_SHIFT).alias("class")
    shared_counts = postings.groupBy("shingle").count().filter("count > 1")
    shared_shingles = shared_counts.select("shingle", frequency_class)
    token = F.col("class") + F.shiftrightunsigned("shingle", 64 - _CLASS_SHIFT)
    return checkpoint_and_free_shuffles(
        join_lookup(postings, shared_shingles, "shingle", "inner")
        .groupBy("set_key")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
        .join(candidate_sets, "set_key")
        .filter(F.size("tokens") >= settings.least_overlap(F.col("size")))
        .withColumn("node", F.xxhash64("size", "tokens"))
    )


def _prefix(tokens: Column, size: Column, settings: JoinSettings) -> Column:
    """Return the shared tokens in a set's prefix. Unique shingles sort first and fill the rest."""
    length = F.size(tokens) - settings.least_overlap(size) + settings.subset_size
    return F.slice(tokens, 1, length.cast("int"))


def _build_cells(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Group nodes into cells by anchor token, salting oversized groups.

    The anchor is the first token of the highest frequency class in a node's prefix.
    """
    nodes = profiles.groupBy("node").agg(
        F.sum("copies").alias("weight"),
        *(F.first(name).alias(name) for name in ("size", "tokens")),
    )
    prefix = _prefix(F.col("tokens"), F.col("size"), settings)

    def pick_higher_class(acc: Column, token: Column) -> Column:
        is_higher = F.shiftright(token, _CLASS_SHIFT) > F.shiftright(acc, _CLASS_SHIFT)
        return F.when(is_higher, token).otherwise(acc)

    nodes = checkpoint_and_free_shuffles(
        nodes.withColumn(
            "anchor", F.aggregate(prefix, F.lit(0).cast("long"), pick_higher_class)
        )
    )
    load_factor = F.greatest(
        F.count("*") / settings.cell_nodes,
        F.sum(F.size("tokens")) / settings.cell_shingles,
    )
    hot_anchors = checkpoint_and_free_shuffles(
        nodes.groupBy("anchor")
        .agg(F.ceil(load_factor).alias("ways"))
        .filter("ways > 1")
    )
    return checkpoint_and_free_shuffles(
        Lookup.of(hot_anchors, ["anchor"])
        .attach(nodes)
        .groupBy(F.xxhash64("anchor", F.pmod("node", "ways")).alias("cell"))
        .agg(
            F.collect_list(F.struct("node", "weight", "size", "tokens")).alias("nodes"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )


def _candidate_pairs(cells: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the distinct cell pairs (``cell`` <= ``other``) that may contain linked nodes."""
    cells = cells.select(
        "cell",
        "largest",
        settings.least_overlap(F.col("smallest")).alias("least"),
        F.transform(
            "nodes", lambda node: _prefix(node["tokens"], node["size"], settings)
        ).alias("prefixes"),
    )

    def build_postings(df: DataFrame, keys: Column) -> DataFrame:
        return checkpoint_and_free_shuffles(
            df.select(F.explode(keys).alias("key"), "cell", "largest", "least")
        )

    postings = build_postings(cells, F.array_distinct(F.flatten("prefixes")))
    boundary = settings.boundary
    if boundary is None:
        boundary = choose_cheapest_boundary(
            _costs_by_size(cells, postings, settings.subset_size)
        )
    # Sets that can match on fewer than subset_size shingles must be scanned, regardless of size.
    is_light = (F.col("largest") < boundary) & (F.col("least") >= settings.subset_size)

    subsets = build_postings(
        cells.filter(is_light), _hash_subsets(F.col("prefixes"), settings.subset_size)
    )
    light_pairs = _join_cells_on_keys(subsets, subsets)
    heavy_pairs = (
        _join_cells_on_keys(postings.filter(~is_light), postings)
        .groupBy("cell", "other", "least")
        .count()
        .filter(F.col("count") >= F.least("least", F.lit(settings.subset_size)))
    )
    ordered_pair = F.least("cell", "other").alias("cell"), F.greatest(
        "cell", "other"
    ).alias("other")
    return (
        light_pairs.select(*ordered_pair)
        .union(heavy_pairs.select(*ordered_pair))
        .distinct()
    )


def _costs_by_size(
    cells: DataFrame, postings: DataFrame, subset_size: int
) -> list[tuple]:
    """Return (max size, subsets to enumerate, postings to scan instead) for each size bucket."""

    def add_subset_count(acc: Column, prefix: Column) -> Column:
        n_permutations = prod(
            F.size(prefix).cast("double") - i for i in range(subset_size)
        )
        return acc + n_permutations / factorial(subset_size)

    subset_costs = cells.select(
        "largest",
        F.aggregate("prefixes", F.lit(0.0), add_subset_count).alias("subsets"),
    )
    shared_keys = (
        postings.groupBy("key").agg(F.count("*").alias("scanned")).filter("scanned > 1")
    )
    scan_costs = join_lookup(postings, shared_keys, "key").select(
        "largest", F.coalesce("scanned", F.lit(1)).alias("scanned")
    )
    size_buckets = union_all([subset_costs, scan_costs]).groupBy(
        F.floor(F.log2("largest") * _SIZE_STEPS_PER_DOUBLING)
    )
    totals = size_buckets.agg(F.max("largest"), F.sum("subsets"), F.sum("scanned"))
    return [row[1:] for row in totals.collect()]


def _hash_subsets(prefixes: Column, subset_size: int) -> Column:
    """Hash every distinct subset of ``subset_size`` tokens in any of a cell's prefixes."""

    def hash_cell_subsets(prefixes: list[list[int]]) -> np.ndarray:
        subsets = {
            subset
            for prefix in prefixes
            for subset in combinations(prefix, subset_size)
        }
        return mix_hashes(
            np.array(list(subsets), np.uint64).reshape(-1, subset_size)
        ).sum(axis=1)

    def enumerate_subsets(cells: pa.Array) -> pa.Array:
        hashes = [hash_cell_subsets(cell.as_py()) for cell in cells]
        return to_list_array(
            np.concatenate(hashes).view(np.int64),
            sizes_to_offsets(list(map(len, hashes))),
        )

    return F.arrow_udf(enumerate_subsets, "array<long>")(prefixes)


def _join_cells_on_keys(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per cell pair and shared key, dropping pairs whose sizes rule out a match."""
    others = postings.toDF("key", "other", "other_largest", "other_least")
    return probes.join(others, "key").filter(
        "other_largest >= least AND largest >= other_least"
    )


def _verify_candidates(
    pairs: DataFrame, cells: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each linked node's total neighbour weight and one connected node, per cell pair.

    A cell that appears in many pairs is a hot key, so the joins are kept separate to let Spark
    split skewed partitions.
    """
    pairs = checkpoint_and_free_shuffles(pairs)
    left_cells = cells.select("cell", "nodes")
    right_cells = left_cells.toDF("other", "others")
    cross_pairs = (
        pairs.filter("cell != other")
        .join(left_cells, "cell")
        .join(right_cells, "other")
    )
    self_pairs = left_cells.join(pairs.filter("cell = other"), "cell", "left_semi")
    return (
        union_all([cross_pairs, self_pairs])
        .select("nodes", "others")
        .mapInArrow(
            partial(_compare_cells, ratio=settings.ratio),
            "node long, partner long, reached long, reaches_itself boolean",
        )
    )


def _compare_cells(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for left_nodes, right_nodes in zip(*batch.columns, strict=True):
            left = _Cell(left_nodes.values)
            right = _Cell(right_nodes.values) if right_nodes.is_valid else left
            overlaps = left.overlaps(right)
            union_sizes = left.sizes[:, None] + right.sizes - overlaps
            adjacency = overlaps * ratio.denominator >= union_sizes * ratio.numerator
            links += _spanning_links(left, right, adjacency)
        if links:
            columns = [np.concatenate(column) for column in zip(*links, strict=True)]
            yield pa.record_batch(
                columns, ["node", "partner", "reached", "reaches_itself"]
            )


class _Cell:
    """A cell's nodes, with all tokens in one sorted array and their node indices in ``owners``."""

    def __init__(self, nodes: pa.StructArray):
        *scalar_columns, tokens = nodes.flatten()
        self.ids, self.weights, self.sizes = (
            column.to_numpy() for column in scalar_columns
        )
        order = np.argsort(flat_tokens := tokens.flatten().to_numpy())
        self.tokens = flat_tokens[order]
        self.owners = np.repeat(
            np.arange(len(nodes)), np.diff(tokens.offsets.to_numpy())
        )[order]

    def overlaps(self, other: "_Cell") -> np.ndarray:
        """Count the shared tokens of each node pair, chunking the vocabulary to limit memory."""
        vocabulary = self.tokens[np.diff(self.tokens, prepend=-1) != 0]
        chunk_size = _MATRIX_ENTRIES // max(len(self.ids), len(other.ids))
        counts = np.zeros((len(self.ids), len(other.ids)), np.int64)
        for start in range(0, len(vocabulary), chunk_size):
            incidence = self._incidence(chunk := vocabulary[start : start + chunk_size])
            counts += (
                incidence @ (incidence if other is self else other._incidence(chunk)).T
            ).astype(np.int64)
        return counts

    def _incidence(self, chunk: np.ndarray) -> np.ndarray:
        span = slice(*np.searchsorted(self.tokens, [chunk[0], chunk[-1] + 1]))
        columns = np.searchsorted(chunk, self.tokens[span])
        in_chunk = chunk[columns] == self.tokens[span]
        matrix = np.zeros((len(self.ids), len(chunk)), np.float32)
        matrix[self.owners[span][in_chunk], columns[in_chunk]] = 1
        return matrix


def _spanning_links(left: _Cell, right: _Cell, adjacency: np.ndarray) -> list[tuple]:
    """Reduce an adjacency matrix to one row per linked node, with its smallest connected id."""
    sentinel = np.iinfo(np.int64).max
    connected = (
        adjacency | np.eye(len(adjacency), dtype=bool) if right is left else adjacency
    )
    left_labels = left.ids
    while True:
        right_labels = np.minimum(
            right.ids, np.where(connected, left_labels[:, None], sentinel).min(axis=0)
        )
        next_labels = np.minimum(
            left_labels, np.where(connected, right_labels, sentinel).min(axis=1)
        )
        if np.array_equal(next_labels, left_labels):
            break
        left_labels = next_labels

    if right is left:
        sides = [
            (left.ids, left_labels, adjacency @ left.weights, adjacency.diagonal())
        ]
    else:
        sides = [
            (
                left.ids,
                left_labels,
                adjacency @ right.weights,
                np.zeros(len(left.ids), bool),
            ),
            (
                right.ids,
                right_labels,
                left.weights @ adjacency,
                np.zeros(len(right.ids), bool),
            ),
        ]
    return [tuple(column[side[2] > 0] for column in side) for side in sides]


def _linked_sets(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked set's ``component_id`` and matching row count (``reached``).

    The count includes the set's own rows.
    """
    nodes = (
        links.groupBy("node")
        .agg(
            F.sum("reached").alias("reached"),
            F.max("reaches_itself").alias("reaches_itself"),
        )
        .join(component_roots(links.select("node", "partner")), "node", "left")
    )
    uncounted_copies = F.when(F.col("reaches_itself"), 0).otherwise(F.col("copies"))
    sets = checkpoint_and_free_shuffles(
        join_lookup(profiles, nodes, "node", "inner").select(
            "set_key",
            "first_id",
            F.coalesce("root", "node").alias("root"),
            (F.col("reached") + uncounted_copies).alias("reached"),
        )
    )
    component_ids = sets.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_lookup(sets, component_ids, "root").select(
        "set_key", "component_id", "reached"
    )
