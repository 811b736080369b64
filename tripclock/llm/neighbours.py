"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest.

The splitting hyperplanes are fitted on a bounded sample, and every row is then assigned to a leaf
in each tree. Each query runs a best-first search over all trees with a single priority queue.
Candidates from the visited leaves are reranked by exact cosine similarity.

The number of leaves to visit is calibrated by running a brute-force search for a sample of queries
and measuring how many leaves they need to reach the target recall.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tripclock.llm.execution import CachedBroadcast, checkpoint_and_free_shuffles
from tripclock.llm.words import to_list_array, sizes_to_offsets
from tripclock.operators.frames import create_small_frame
from tripclock.operators.joins import Lookup

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_REFINEMENTS = 4
_MIN_SAMPLE_PER_LEAF = 8
_BLOCK_ENTRIES = 1 << 20
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the forest.

    ``sample_rows`` caps the sample used to fit hyperplanes, and ``probe_queries`` caps the sample
    used to calibrate recall. A task holds about ``cell_values`` vector components for the indexed
    rows, and the same number for the queries.
    """

    trees: int = 4
    leaf_rows: int = 64
    sample_rows: int = 32_768
    probe_queries: int = 256
    recall: float = 0.97
    cell_values: int = 1 << 20
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: the root is 1; ``n`` has children ``2n`` and ``2n + 1``.

    Leaves are numbered consecutively across all trees. Input vectors must be L2-normalised.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 2**depth, sample.shape[1]))
        thresholds = np.zeros((trees, 2**depth))
        for tree in range(trees):
            node_points = {1: sample}
            for node in range(1, 2**depth):
                points = node_points.pop(node)
                normals[tree, node] = _find_split_direction(points, rng)
                projections = points @ normals[tree, node]
                thresholds[tree, node] = np.median(projections) if len(points) else 0.0
                above = projections > thresholds[tree, node]
                node_points[2 * node], node_points[2 * node + 1] = (
                    points[~above],
                    points[above],
                )
        return cls(normals, thresholds)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector (row) in each tree (column)."""
        trees, leaves_per_tree = self.cuts.shape
        nodes = np.ones((trees, len(vectors)), np.intp)
        for tree, tree_nodes in enumerate(nodes):
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", vectors, self.normals[tree, tree_nodes]
                )
                tree_nodes[:] = 2 * tree_nodes + (
                    projections > self.cuts[tree, tree_nodes]
                )
        return (nodes.T + leaves_per_tree * (np.arange(trees) - 1)).astype(np.int32)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the query's summed squared distance to separating planes."""
        trees, leaves_per_tree = self.cuts.shape
        get_margin = (self.normals @ query - self.cuts).item
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = get_margin(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + leaves_per_tree * (tree - 1)


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Only ``vec_id`` and ``embedding`` are read from the inputs. The result has ``query_id``,
    ``rank``, ``vec_id`` and ``score``, the cosine similarity in double precision. Self-matches are
    excluded and ties are broken by the smaller id. A query has fewer than ``k`` results only if
    there are too few rows.

    Null ids are dropped, as are vectors that are null or zero, have a null or non-finite component,
    or do not have the most common dimension in ``rows``. Rows are deduplicated. An id with several
    vectors is returned once with its best score, which may also reduce the number of results.
    Either input may be empty.
    """
    rows, spark = _filter_valid_vectors(rows), rows.sparkSession
    dim_counts = rows.groupBy(F.size("embedding").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    matches_dim = F.size("embedding") == dim
    queries = checkpoint_and_free_shuffles(
        _filter_valid_vectors(queries).where(matches_dim).distinct()
    )
    if not (n_queries := queries.count()):
        return create_small_frame(
            spark, [], "query_id long, rank int, vec_id long, score double"
        )

    forest = _fit_forest(rows.where(matches_dim), n_rows, settings)
    index = _build_index(rows.where(matches_dim), CachedBroadcast(spark, forest), k)
    leaf_counts = (
        index.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes = np.bincount(
        leaf_counts["leaf"], leaf_counts["count"], forest.cuts.size
    ).astype(np.int64)
    rows_per_task = max(1, settings.cell_values // dim)
    n_visits = _visits_for_recall(queries, index, forest, k, settings)
    layout = CachedBroadcast(
        spark,
        _CellLayout(forest, sizes_to_offsets(leaf_sizes), rows_per_task, n_visits, k),
    )

    routed_rows = index.withColumn("draw", F.xxhash64("vec_id")).mapInArrow(
        lambda batches: (
            part for batch in batches for part in layout.value.store(batch)
        ),
        f"cell long, leaf int, {queries.schema.toDDL()}",
    )
    routed_queries = queries.mapInArrow(
        lambda batches: (part for batch in batches for part in layout.value.ask(batch)),
        f"cell long, leaves array<int>, {queries.schema.toDDL()}",
    )
    cogrouped = _cogroup_by_cell(
        checkpoint_and_free_shuffles(routed_queries), routed_rows, rows_per_task
    )
    candidates = cogrouped.applyInArrow(
        lambda query_table, row_table: _rerank(query_table, row_table, k),
        _RESULT_SCHEMA,
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _top_k_per_query(best_scores, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def exact_neighbours(queries: pa.Table, rows: DataFrame, k: int) -> DataFrame:
    """Find exact neighbours for a small query set in one scan, keeping the rows' other columns."""
    broadcast_queries = CachedBroadcast(
        rows.sparkSession,
        (queries["vec_id"].to_numpy(), _to_scaled_matrix(queries["embedding"])),
    )
    passthrough_schema = rows.drop("embedding").schema

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKAccumulator(
                *broadcast_queries.value,
                batch["vec_id"].to_numpy(),
                _to_scaled_matrix(batch["embedding"]),
                k,
            )
            top_k.compare(np.arange(len(top_k.query_ids)), np.arange(len(batch)))
            query_idx, row_idx, scores = top_k.finish()
            neighbours = batch.select(passthrough_schema.names).take(row_idx)
            names = ["query_id", "score", *passthrough_schema.names]
            yield pa.record_batch(
                [top_k.query_ids[query_idx], scores, *neighbours.columns], names
            )

    return _top_k_per_query(
        rows.mapInArrow(
            scan_partition, f"query_id long, score double, {passthrough_schema.toDDL()}"
        ),
        k,
    )


def _cogroup_by_cell(
    queries: DataFrame, rows: DataFrame, queries_per_task: int
) -> PandasCogroupedOps:
    """Cogroup by cell. For skewed cells, salt queries into blocks and replicate rows per block."""
    block_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / queries_per_task).alias("blocks")
    )
    skewed_cells = Lookup.of(
        checkpoint_and_free_shuffles(block_counts.where("blocks > 1")), ["cell"]
    )
    queries, rows = (
        skewed_cells.attach(df).fillna({"blocks": 1}) for df in (queries, rows)
    )
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    rows = rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return queries.groupBy("cell", "block").cogroup(rows.groupBy("cell", "block"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding without null components.

    Spark sorts NaN above every number, so checking the min and max detects any non-finite value.
    """
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_valid = (
        F.isnotnull("vec_id") & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    Scaling prevents overflow when squaring and leaves cosine similarities unchanged.
    """
    values = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def _find_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Iteratively align a random direction with the line between the centroids of its split."""
    direction = rng.normal(size=points.shape[1])
    for _ in range(_REFINEMENTS if len(points) else 0):
        projections = points @ direction
        sides = np.sign(projections - projections.mean())
        centroid_axis = (sides - sides.mean()) @ points
        if np.linalg.norm(centroid_axis) > _ROUNDING_TOLERANCE:
            direction = centroid_axis
    return _l2_normalise(direction)


def _fit_forest(rows: DataFrame, n_rows: int, settings: ForestSettings) -> Forest:
    sample = _l2_normalise(
        _to_scaled_matrix(
            _sample_by_hash(rows, n_rows, settings.sample_rows)["embedding"]
        )
    )
    max_leaves = min(n_rows // settings.leaf_rows, len(sample) // _MIN_SAMPLE_PER_LEAF)
    return Forest.fit(
        sample, settings.trees, max(max_leaves, 1).bit_length() - 1, settings.seed
    )


def _sample_by_hash(rows: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Sample the rows in the lowest hash buckets. Prefiltering keeps the final merge small."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_rows))
    sample = (
        rows.where(bucket < 2 * max_rows)
        .orderBy(bucket, "vec_id")
        .limit(max_rows)
        .toArrow()
    )
    return sample if len(sample) else rows.orderBy("vec_id").limit(max_rows).toArrow()


def _build_index(rows: DataFrame, forest: CachedBroadcast, k: int) -> DataFrame:
    """Deduplicate rows and add a ``leaves`` column with their leaf id in each tree.

    Identical vectors tie for every query, so only their ``k + 1`` smallest ids are kept.
    """

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        leaves = forest.value.leaves_of(_l2_normalise(_to_scaled_matrix(vectors)))
        return to_list_array(
            leaves.ravel(), np.arange(len(leaves) + 1) * leaves.shape[1]
        )

    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    deduplicated = (
        rows.withColumn("place", id_rank)
        .where(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )
    return checkpoint_and_free_shuffles(
        deduplicated.withColumn(
            "leaves", F.arrow_udf(assign_leaves, "array<int>")("embedding")
        )
    )


def _visits_for_recall(
    queries: DataFrame,
    index: DataFrame,
    forest: Forest,
    k: int,
    settings: ForestSettings,
) -> int:
    """Return the number of leaf visits needed to reach the target recall on sampled queries."""
    probes = (
        queries.orderBy(F.xxhash64("vec_id")).limit(settings.probe_queries).toArrow()
    )
    leaf_ranks = {
        query_id: np.argsort(list(forest.nearest_leaves(vector))) + 1
        for query_id, vector in zip(
            probes["vec_id"].to_pylist(),
            _l2_normalise(_to_scaled_matrix(probes["embedding"])),
        )
    }
    ground_truth = (
        exact_neighbours(probes, index, k).select("query_id", "leaves").collect()
    )
    required_visits = [
        leaf_ranks[query_id][leaves].min() for query_id, leaves in ground_truth
    ]
    return int(np.quantile(required_visits or [1], settings.recall, method="higher"))


@dataclass(frozen=True)
class _CellLayout:
    """Range partitioning of the leaves into cells, using the leaf offsets in ``starts``.

    Large leaves span several cells. Each tree starts a new cell, so no cell holds a row twice.
    """

    forest: Forest
    starts: np.ndarray
    cell_rows: int
    visits: int
    k: int

    def store(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit each row once per tree, with its leaf and cell ids."""
        leaves_by_tree = batch["leaves"].flatten().to_numpy().reshape(len(batch), -1).T
        for tree, leaves in enumerate(leaves_by_tree):
            positions = (
                self.starts[leaves]
                + batch["draw"].to_numpy() % np.diff(self.starts)[leaves]
            )
            columns = [
                tree + positions // self.cell_rows,
                leaves,
                batch["vec_id"],
                batch["embedding"],
            ]
            yield pa.record_batch(columns, ["cell", "leaf", "vec_id", "embedding"])

    def ask(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit each query once per cell it visits, with the leaves to search in that cell."""
        offsets = self.starts.tolist()
        cell_size = self.cell_rows
        leaves_per_tree = self.forest.cuts.shape[1]
        for query_idx, query in enumerate(
            _l2_normalise(_to_scaled_matrix(batch["embedding"]))
        ):
            leaves_by_cell = {}
            for leaf in self._visited(query, offsets):
                for cell in range(
                    offsets[leaf] // cell_size, -(-offsets[leaf + 1] // cell_size)
                ):
                    leaves_by_cell.setdefault(
                        leaf // leaves_per_tree + cell, []
                    ).append(leaf)
            leaves = pa.array(list(leaves_by_cell.values()), pa.list_(pa.int32()))
            columns = [
                pa.array(list(leaves_by_cell)),
                leaves,
                *batch.take([query_idx] * len(leaves_by_cell)).columns,
            ]
            yield pa.record_batch(columns, ["cell", "leaves", "vec_id", "embedding"])

    def _visited(self, query: np.ndarray, offsets: list[int]) -> Iterator[int]:
        """Yield the nearest ``visits`` leaves, then more until ``k`` other rows are guaranteed."""
        rows_needed = (self.k + 1) * len(self.forest.cuts)
        for n_visited, leaf in enumerate(self.forest.nearest_leaves(query)):
            if n_visited >= self.visits and rows_needed <= 0:
                return
            rows_needed -= offsets[leaf + 1] - offsets[leaf]
            yield leaf


class _TopKAccumulator:
    """Tracks each query's ``k`` most similar rows among those compared so far."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        row_ids: np.ndarray,
        rows: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self._row_ids = row_ids
        self._k = k
        self._queries, self._rows = queries, rows
        self._query_norms, self._row_norms = (
            np.linalg.norm(m, axis=1) for m in (queries, rows)
        )
        self._bars = np.full((len(queries), k), -2.0)
        self._kept = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]

    def compare(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        rows = (self._rows[row_idx] / self._row_norms[row_idx, None]).T
        for chunk in np.array_split(
            query_idx, 1 + len(query_idx) * len(row_idx) // _BLOCK_ENTRIES
        ):
            approx_scores = self._queries[chunk] @ rows / self._query_norms[chunk, None]
            approx_scores[self.query_ids[chunk, None] == self._row_ids[row_idx]] = (
                -np.inf
            )
            top_scores = np.partition(
                np.hstack([self._bars[chunk], approx_scores]), -self._k
            )[:, -self._k :]
            self._bars[chunk] = top_scores
            i, j = np.nonzero(approx_scores >= top_scores[:, :1] - _ROUNDING_TOLERANCE)
            self._kept.append(
                self._first_k(chunk[i], row_idx[j], self._cosines(chunk[i], row_idx[j]))
            )

    def finish(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and cosine similarities of the top matches."""
        return self._first_k(*map(np.concatenate, zip(*self._kept, strict=True)))

    def _cosines(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Compute final cosine scores per pair, as matrix product rounding depends on position."""
        chunks = np.array_split(
            np.arange(len(query_idx)),
            1 + len(query_idx) * self._rows.shape[1] // _BLOCK_ENTRIES,
        )
        dot_products = [
            (self._queries[query_idx[chunk]] * self._rows[row_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
        return np.concatenate(dot_products) / (
            self._query_norms[query_idx] * self._row_norms[row_idx]
        )

    def _first_k(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> tuple:
        order = np.lexsort((self._row_ids[row_idx], -scores, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self._k
        ]
        return query_idx[order], row_idx[order], scores[order]


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Score a query block against its visited leaves in one cell and keep the top ``k`` each."""
    if not len(queries) or not len(rows):
        return pa.table(
            [np.empty(0, int), np.empty(0, int), np.empty(0)],
            ["query_id", "vec_id", "score"],
        )
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    top_k = _TopKAccumulator(
        query_ids,
        _to_scaled_matrix(queries["embedding"]),
        row_ids,
        _to_scaled_matrix(rows["embedding"]),
        k,
    )
    query_leaves = queries["leaves"].combine_chunks()
    parent_query_idx = query_leaves.value_parent_indices().to_numpy()
    row_idx_by_leaf = _positions_by_value(rows["leaf"].to_numpy())
    for leaf, positions in _positions_by_value(
        query_leaves.flatten().to_numpy()
    ).items():
        if leaf in row_idx_by_leaf:
            top_k.compare(parent_query_idx[positions], row_idx_by_leaf[leaf])
    query_idx, row_idx, scores = top_k.finish()
    return pa.table(
        [query_ids[query_idx], row_ids[row_idx], scores],
        ["query_id", "vec_id", "score"],
    )


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values)
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:]), strict=True))
