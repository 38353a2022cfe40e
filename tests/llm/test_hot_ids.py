"""Test data skew handling: no single task receives all rows of a hot id, regardless of row count."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support.compare import assert_rows_equal
from tests.support.rows import table
from tillhouse.llm.corpus_totals import (
    CorpusAggregation,
    NgramOccurrences,
    ShardingConfig,
)
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.neighbours import CollisionSearch
from tillhouse.llm.substring_dedup import remove_repeated_passages

SKEWED_DATASETS = {
    "one row repeated": [(7, prose(1, 20))] * 1500,
    "one text without ids": [(None, prose(1, 20))] * 1500,
    "empty texts": [(doc_id, "") for doc_id in range(1500)],
}


@pytest.mark.parametrize("crowd", SKEWED_DATASETS)
def test_shard_size_is_bounded_for_skewed_data(spark, crowd):
    def emit_one_ngram_per_text(texts):
        return NgramOccurrences(
            np.zeros(len(texts), np.uint64),
            np.zeros(len(texts), np.uint32),
            np.ones(len(texts), int),
        )

    def summarize_shard(shard, occurrences, totals):
        return pa.table({"size": [shard.num_rows], "total": totals[:1]})

    aggregation = CorpusAggregation(
        emit_one_ngram_per_text,
        lambda shard: np.ones(shard.num_rows, int),
        np.add,
        0,
        np.uint64,
    )
    shards = aggregation.apply(
        make_documents_df(spark, SKEWED_DATASETS[crowd]),
        summarize_shard,
        "size bigint, total bigint",
        ShardingConfig(12_000),
    )
    sizes, totals = zip(*shards.collect())
    assert set(totals) == {sum(sizes)} == {1500} and max(sizes) < 300


def test_substring_dedup_is_consistent_across_rows_of_hot_id(spark, as_if_large):
    rows = [
        (1, prose(1, 12)),
        (9, prose(1, 25)),
        *[(7, prose(1, 20)), (None, prose(1, 30))] * 300,
    ]
    deduped_rows = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows)),
        5,
        ShardingConfig(20_000),
    ).collect()
    assert_rows_equal(
        [
            (r.doc_id, r.n_words, r.n_removed, split_on_whitespace(r.text))
            for r in deduped_rows
        ],
        reference_substring_dedup(rows, 5),
    )
    assert {row[name] for row in deduped_rows for name in CONFLICTING_COLUMNS} == {
        "kept"
    }


def test_tile_size_is_bounded_for_hot_ids_with_duplicate_or_distinct_texts(spark):
    class SizeCheckedJoin(JaccardJoin):
        def _join_tile(self, tile, spanning):
            if tile.num_rows > 60:
                raise MemoryError(f"A tile holds {tile.num_rows} sets")
            return JaccardJoin._join_tile(self, tile, spanning)

    make_text = partial(prose, words=40)
    duplicate_rows = [(5, make_text(1))] * 400 + [(3, f"{make_text(1)} more")]
    distinct_rows = [(8, f"{make_text(2)} {i}") for i in range(200)] + [
        (9, make_text(2)),
        (4, make_text(3)),
    ]
    groups = SizeCheckedJoin(chunk_sets=16).groups(
        make_documents_df(spark, duplicate_rows + distinct_rows)
    )
    expected = [(5, 3, 400), (3, 3, 1), (8, 8, 200), (9, 8, 1), (4, 4, 1)]
    assert_rows_equal(groups.groupBy("doc_id", "component_id").count(), expected)


def test_hot_id_is_spread_across_index_shards_and_deduplicated_in_results(spark):
    class SizeCheckedSearch(CollisionSearch):
        def _search(self, block, shard, threshold):
            if max(block.num_rows, shard.num_rows) > 200:
                raise MemoryError(
                    f"A task holds {block.num_rows} queries and {shard.num_rows} vectors"
                )
            return CollisionSearch._search(self, block, shard, threshold)

    rows = [(0, [1, 0]), (1, [1, 3]), (2, [5, 1]), *[(2, [2, 1])] * 400]
    vectors = table(spark, "vec_id bigint, embedding array<float>", rows)
    neighbours = SizeCheckedSearch(shard_size=100, block_size=100).nearest(
        vectors.where("vec_id <> 1"), vectors
    )
    assert_rows_equal(
        neighbours, [(0, 1, 2, 5.0), (0, 2, 1, 1.0), (2, 1, 1, 8.0), (2, 2, 0, 5.0)]
    )
