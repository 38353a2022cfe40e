"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_rows_equal
from tillhouse.llm.corpus_totals import ShardingConfig
from tillhouse.llm.jaccard_join import JaccardJoin


def make_shingles(text: str | None, width: int) -> frozenset:
    words = split_on_whitespace((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(shingles: dict[int, frozenset], threshold: str) -> list[tuple]:
    pairs = (
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a] & shingles[b]
    )
    scored_pairs = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(threshold)
    ]


def find_components(shingles: dict[int, frozenset], threshold: str) -> list[tuple]:
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b, _ in find_similar_pairs(shingles, threshold):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return [(doc_id, len(shingles[doc_id]), root) for doc_id, root in roots.items()]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build near-duplicates above and below the threshold, a chain of small edits, boilerplate and edge cases."""
    rng = random.Random(2)

    def apply_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(["x", "X", "y", "É", "é"])
        return " ".join(words)

    texts = [apply_edits(prose(1, 70), rng.randrange(4)) for _ in range(90)]
    texts += [
        apply_edits(prose(seed % 15 + 2, 50), rng.randrange(3)) for seed in range(45)
    ]
    texts += [f"{prose(20, 30)} {prose(seed, 4)}" for seed in range(30, 50)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        prose(21, 20_000),
        apply_edits(prose(21, 20_000), 40),
        prose(22, 80),
    ]
    for _ in range(12):
        texts.append(apply_edits(texts[-1], 1))
    return list(zip(rng.sample(range(-900, 900), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "chunk_sets", "fan_out"),
    [(4, "0.85", 4, 99), (5, "0.8", 384, 3)],
)
def test_groups_match_brute_force_regardless_of_tiling(
    spark, rows, width, threshold, chunk_sets, fan_out
):
    join = JaccardJoin(
        width,
        float(threshold),
        chunk_sets=chunk_sets,
        sharding=ShardingConfig(80_000, fan_out),
    )
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    assert_rows_equal(
        join.groups(make_documents_df(spark, rows)),
        find_components(shingles, threshold),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    shingles = {doc_id: make_shingles(text, 4) for doc_id, text in sorted(rows)}
    min_ids = {}
    for doc_id, shingle_set in shingles.items():
        min_ids.setdefault(shingle_set, doc_id)
    duplicate_pairs = [
        (min_ids[shingle_set], doc_id, 1.0)
        for doc_id, shingle_set in shingles.items()
        if shingle_set and min_ids[shingle_set] != doc_id
    ]
    similar_pairs = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_ids.items()}, "0.85"
    )
    assert len(similar_pairs) > 30
    assert_rows_equal(
        JaccardJoin(4, 0.85, chunk_sets=8).pairs(make_documents_df(spark, rows)),
        duplicate_pairs + similar_pairs,
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, range(size))) for size in (20, 17, 14)]
    assert_rows_equal(
        JaccardJoin(1, 0.85).pairs(make_documents_df(spark, enumerate(texts))),
        [(0, 1, 0.85)],
    )


def test_keeps_one_id_per_group_with_all_its_rows_and_columns(spark):
    retained_rows = [(1, "a b"), (1, "a b"), (None, "a b"), (4, None), (5, None)]
    # Both rows with id 2 belong to one document, which transitively links id 3 to id 1.
    docs = make_documents_df(spark, [*retained_rows, (2, "A  B"), (2, "c"), (3, "c")])
    expected = with_conflicting_columns(
        make_documents_df(spark, retained_rows), "component_id"
    )
    assert_rows_equal(
        JaccardJoin().drop_near_duplicates(
            with_conflicting_columns(docs, "component_id")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).collect() == []
