"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_rows_equal, get_physical_plan
from tillhouse.llm.corpus_totals import ShardingConfig
from tillhouse.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def enumerate_ngrams(text):
        words = split_on_whitespace(text)
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    expected = []
    for doc_id, text in rows:
        rank = float("inf") if doc_id is None else doc_id
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if first_doc_by_ngram.get(ngram, rank) < rank
        ]
        removed_indices = {
            index for start in starts for index in range(start, start + window)
        }
        retained_words = [
            word
            for index, word in enumerate(split_on_whitespace(text))
            if index not in removed_indices
        ]
        expected.append(
            (
                doc_id,
                len(retained_words) + len(removed_indices),
                len(removed_indices),
                retained_words,
            )
        )
    return expected


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (1, ShardingConfig()),
        (5, ShardingConfig(40_000)),
        (5, ShardingConfig(20_000, 3)),
    ],
)
def test_removed_words_match_brute_force(spark, window, sharding):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "A", "b\n", "é"], k=rng.randrange(30)))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 20_000),
        f"new {prose(1, 20_000)} end",
    ]
    texts += ["the same six words in all"] * 50
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], "the same id"),
        (None, texts[2]),
        (None, "no id at all here"),
        (2**62, "a"),
    ]
    deduped_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window, sharding
    ).collect()
    assert_rows_equal(
        [
            (r.doc_id, r.n_words, r.n_removed, split_on_whitespace(r.text))
            for r in deduped_rows
        ],
        reference_substring_dedup(rows, window),
    )


def test_merges_windows_into_maximal_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, "a b c d"),
        (2, "e f"),
        (3, " x\ta b c\ne f  y\n\nc d "),
        (4, "p q p q"),
        (5, None),
    ]
    deduped_rows = (
        remove_repeated_passages(make_documents_df(spark, rows), window=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        "a b c d",
        "e f",
        " x\ty\n\n",
        "p q p q",
        None,
    ]
    assert [row.removed_spans for row in deduped_rows] == [
        [],
        [],
        [(1, 6), (7, 9)],
        [],
        [],
    ]


def test_preserves_other_columns_and_shuffles_text_once(spark, typical_tables):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{typical_tables}/documents.parquet"), "n_words"
    )
    deduped_df = remove_repeated_passages(docs_df)
    rows = deduped_df.collect()
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {
        "kept"
    } and rows[0].n_words > 0
    assert "ReusedExchange" in get_physical_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
