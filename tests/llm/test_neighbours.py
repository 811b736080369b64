import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import read_arrow
from tripclock.llm.neighbours import Forest, ForestSettings, nearest_neighbours
from tripclock.llm.queries import embedding_neighbours
from tripclock.operators.frames import create_small_frame


def make_vectors_df(spark, rows):
    return create_small_frame(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def recall(neighbours_df, matrix, query_stride):
    """Return recall@5 against brute force, asserting five ranked, exactly scored results per query."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = []
    neighbours_by_query = (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    )
    for query in range(0, len(matrix), query_stride):
        cosines = (unit_vectors * unit_vectors[query]).sum(axis=1)
        neighbours = neighbours_by_query.get_group(query)
        cosines[query] = -2
        assert (
            neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            cosines[neighbours.vec_id], abs=1e-14
        )
        hits += np.isin(
            np.argsort(-cosines, kind="stable")[:5], neighbours.vec_id
        ).tolist()
    return np.mean(hits)


def test_recall_on_sample_embeddings(spark, medium_dir):
    matrix = np.array(
        read_arrow(medium_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    assert recall(embedding_neighbours(spark, medium_dir), matrix, 50) >= 0.9


def test_recall_with_many_duplicates_small_cells_and_few_probes(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 16))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + 0.01 * matrix[1::6]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    settings = ForestSettings(sample_rows=1000, probe_queries=100, cell_values=16 * 300)
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, 5, settings
    )
    assert recall(neighbours_df, matrix, 7) >= 0.9


def test_leaf_search_starts_at_query_leaves_and_visits_all_leaves():
    sample = np.random.default_rng(1).normal(size=(400, 8))
    forest = Forest.fit(sample, trees=3, depth=4, seed=0)
    visit_order = list(forest.nearest_leaves(sample[7] * 1.01))
    assert visit_order[:3] == forest.leaves_of(sample[7:8] * 1.01)[0].tolist()
    assert sorted(visit_order) == list(range(48))


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1e300, 0.0]),
        (4, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (7, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)]
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "score", "rank", "leaves", "query_id"
    )
    neighbours = nearest_neighbours(vectors_df, vectors_df).collect()
    assert {row.query_id for row in neighbours} == {0, 4, 7, 9}
    assert sorted(row[1:] for row in neighbours if row.query_id == 0) == [
        (1, 4, 1),
        (2, 9, 1),
        (3, 7, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, rows):
    assert (
        nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows)
        ).collect()
        == []
    )
