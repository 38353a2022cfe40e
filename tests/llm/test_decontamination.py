"""Test approximate benchmark matching against a dynamic programming edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.rows import table, values
from tillhouse.llm.decontamination import (
    min_substring_edit_distance,
    drop_contaminated,
    with_benchmark_matches,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_finds_all_items_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(7)
    items = [rng.choices("abcd", k=rng.randint(3, 16)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randrange(60)) for _ in range(120)]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = with_benchmark_matches(
        docs,
        table(spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items)))),
        0.25,
        block_bytes,
    )
    for doc_id, _, leaks in actual.collect():
        distances = sorted(
            (reference_edit_distance(item, texts[doc_id]), item_id)
            for item_id, item in enumerate(items)
        )
        assert leaks == [
            (item_id, edits)
            for edits, item_id in distances
            if edits <= len(items[item_id]) // 4
        ]


def test_common_prefix_causes_no_false_positives_or_false_negatives(spark):
    # The questions are synthetic.
    prefix = "which of the following statements is true"
    items = table(
        spark,
        BENCHMARK_SCHEMA,
        [(seed, f"{prefix} {prose(seed, 25)}") for seed in range(3000)],
    )
    clean_text = " ".join(f"{prefix} {prose(seed, 40)}" for seed in range(5000, 5060))
    texts = [
        clean_text,
        f"{clean_text} {prefix} {prose(7, 23)}",
        f"{prefix} {prose(2999, 25)} {clean_text}",
    ]
    assert values(
        with_benchmark_matches(make_documents_df(spark, enumerate(texts)), items),
        "leaks",
    ) == [[], [(7, 2)], [(2999, 0)]]


def test_repeated_word_item_matches_within_but_not_across_documents(spark):
    docs = make_documents_df(
        spark, enumerate(["la " * 200_000, "la " * 700, "la " * 700, "la " * 900])
    ).coalesce(1)
    items = table(spark, BENCHMARK_SCHEMA, [(1, "la " * 1000)])
    assert values(with_benchmark_matches(docs, items), "leaks") == [
        [(1, 0)],
        [],
        [],
        [(1, 100)],
    ]


def test_ignores_case_and_punctuation_and_handles_edge_case_items(spark):
    # The questions are synthetic.
    question = "Which Straße leads to the old mill, and why?"
    items = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, question),
            (1, question),
            (None, "这是什么东西"),
            (2, None),
            (3, "?!"),
            (4, ""),
        ],
    )
    contaminated_texts = [
        "WHICH STRASSE—leads\nto “the” old mill and why",
        f"{prose(1, 20_000)} which straße leads to the mill and why",
        "请问这是什么东西呢",
    ]
    docs = make_documents_df(
        spark,
        [
            (None, text)
            for text in [
                *contaminated_texts,
                "which road leads to a mill and why",
                *EDGE_CASE_TEXTS,
            ]
        ],
    )
    assert values(with_benchmark_matches(docs, items), "leaks") == [
        [(1, 0)],
        [(1, 1)],
        [(None, 0)],
        *[[]] * (1 + len(EDGE_CASE_TEXTS)),
    ]


def test_preserves_clean_rows_and_all_columns(spark):
    clean_rows = [(1, "a c"), (1, "a c"), (None, None)]
    items = table(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (2, "c a b")]), "leaks"
    )
    assert_rows_equal(
        drop_contaminated(docs, items),
        with_conflicting_columns(make_documents_df(spark, clean_rows), "leaks"),
    )
    assert_rows_equal(drop_contaminated(docs, items.limit(0)), docs)
    assert drop_contaminated(make_documents_df(spark, []), items).collect() == []
