import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_arrow
from tripclock.llm.components import component_roots
from tripclock.llm.jaccard import (
    JoinSettings,
    choose_cheapest_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from tripclock.llm.queries import near_duplicate_components
from tripclock.operators.frames import create_small_frame


def brute_force_components(texts, settings=JoinSettings()):
    size = settings.shingle_words
    threshold = Fraction(str(settings.threshold))
    tokenized = [words(text, lower=True) for text in texts]
    shingles = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, bool(w)))}
        for w in tokenized
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingles)
            if j != i and a & b and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingles)
    ]
    components = {}
    for root in range(len(shingles)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += adjacency[node]
    return [
        (i, len(shingles[i]), components[i], len(adjacency[i]))
        for i in range(len(shingles))
    ]


def make_near_duplicate_corpus():
    """Build duplicates, edits, overlapping chains, templated texts and shared passages of many sizes."""
    rng, texts = random.Random(3), EDGE_CASE_TEXTS * 2
    for length in (3, 6, 9, 14, 25, 60, 200):
        base = prose(length, length).split()
        for variant in range(14):
            edited = list(base)
            for _ in range(variant % 4):
                edited[rng.randrange(length)] = rng.choice(
                    ["a", "b", f"own{len(texts)}"]
                )
            texts.append(" ".join(edited[variant % 2 :]))
        texts += [
            " ".join(base).upper(),
            "\n".join(base),
            f"{prose(-length, 30)} {' '.join(base)}",
        ]
        texts += [
            " ".join([*base, *[f"form{n}x{i}" for i in range(length // 6 + 1)]])
            for n in range(3)
        ]
    chain = prose("chain", 160).split()
    texts += [" ".join(chain[start : start + 50]) for start in range(0, 100, 4)]
    texts += [f"{prose('alone', 24)} {n} {n} {n} {n}" for n in (1, 1, 2, 3)]
    texts += [prose("edge", 44), prose("edge", 54), prose("edge", 43)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(cell_nodes=2),
        JoinSettings(boundary=0),
        JoinSettings(boundary=10**6),
        JoinSettings(shingle_words=2, threshold=0.5, subset_size=3, boundary=20),
    ],
    ids=["split cells", "all large", "all small", "loose"],
)
def test_similarity_join_matches_brute_force(spark, settings):
    texts = make_near_duplicate_corpus()
    df = with_conflicting_columns(
        documents(spark, texts), "set_key", "n_shingles", "size"
    )
    assert sorted(jaccard_components(df, settings).collect()) == brute_force_components(
        texts, settings
    )


def test_sample_matches_brute_force_with_broadcast_disabled(
    spark, small_dir, nothing_fits_a_broadcast
):
    texts = read_arrow(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert sorted(
        near_duplicate_components(spark, small_dir).collect()
    ) == brute_force_components(texts)


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = prose(1, 150_000)
    other_text = prose(2)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (8, other_text),
        (8, other_text),
        (9, other_text),
        (1, None),
        (2, ""),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (None, "no id")]), "row", "stays"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        3,
        8,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_boundary_minimises_total_cost():
    assert (
        choose_cheapest_boundary([(40, 90, 20), (4, 1, 9), (9, 12, 10), (20, 30, 50)])
        == 21
    )
    assert choose_cheapest_boundary([(4, 9, 1)]) == choose_cheapest_boundary([]) == 0


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = create_small_frame(
        spark, [*zip(nodes, nodes[1:]), (200, 201), (300, 300)], "a long, b long"
    )
    assert dict(component_roots(edges_df).collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | {201: 200}
