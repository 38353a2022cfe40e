"""Test the corpus queries on the sample tables against reference SQL, brute force or held-out labels."""

import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import query_duckdb
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_tokenization import reference_token_counts
from tests.support.compare import assert_rows_equal
from tests.support.rows import values
from tillhouse.llm import queries
from tillhouse.llm.token_counts import UnigramVocabulary
from tillhouse.llm.tokenization import TOKEN_DTYPE, resolve_tokenizer_path


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Return a column's values keyed by the table's first column, in ascending key order."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def encode_documents(
    data_dir: str, tokenizer_file: str, end_id: int
) -> dict[int, np.ndarray]:
    texts = read_column_by_id(data_dir, "documents", "text")
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_file)
    ).encode_batch([*texts.values()], add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, end_id], TOKEN_DTYPE)
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    ("query", "name", "statement"),
    [
        pytest.param(
            queries.substring_dedup,
            "documents",
            queries.SUBSTRING_DEDUP_SQL,
            id="passages",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            "documents",
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="groups",
        ),
        pytest.param(
            queries.warc_round_trip, "pages", queries.WARC_ROUND_TRIP_SQL, id="archives"
        ),
    ],
)
def test_query_matches_reference_sql(
    spark, typical_tables, as_if_large, query, name, statement
):
    assert_rows_equal(
        query(spark, typical_tables), query_duckdb(typical_tables, name, statement)
    )


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, typical_tables):
    embeddings = read_column_by_id(typical_tables, "embeddings", "embedding")
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    similarities = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, similarities)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, typical_tables).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_packing_preserves_tokens_with_near_optimal_sequence_count(
    spark, typical_tables
):
    packed_rows = queries.best_fit_packing(spark, typical_tables).collect()
    expected_chunks = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(ids[start:][:4096]),
        )
        for doc_id, ids in encode_documents(
            typical_tables, "word_bpe_49k.json", 1
        ).items()
        for start in range(0, len(ids), 4096)
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected_chunks)
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) / 4096 + 2
    )


def test_token_records_round_trip(spark, typical_tables):
    ids_by_doc = encode_documents(typical_tables, "byte_bpe_50k.json", 2)
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert_rows_equal(queries.token_records(spark, typical_tables), expected)


def test_token_counts_match_reference_tokenizer(spark, typical_tables):
    texts = read_column_by_id(typical_tables, "documents", "text")
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    assert_rows_equal(
        queries.token_counts(spark, typical_tables),
        zip(texts, reference_token_counts(vocabulary, [*texts.values()])),
    )


@pytest.mark.parametrize(
    ("query", "truth", "answer", "fold", "least"),
    [
        (queries.quality_scores, ("labels", "quality"), "predicted", (4, 2), 0.93),
        (queries.language_id, ("documents", "lang"), "lang_pred", (3, 1), 0.95),
    ],
)
def test_held_out_accuracy(spark, typical_tables, query, truth, answer, fold, least):
    labels = read_column_by_id(typical_tables, *truth)
    rows = query(spark, typical_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    assert (
        np.mean(
            [
                row[answer] == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        >= least
    )


def test_benchmark_contamination_is_flagged_with_few_false_positives(
    spark, typical_tables
):
    def read_normalized_texts(table_name: str) -> dict:
        return {
            key: re.sub(r"\W+", " ", text.lower())
            for key, text in read_column_by_id(
                typical_tables, table_name, "text"
            ).items()
        }

    benchmark_items = [
        item.strip() for item in read_normalized_texts("benchmark").values()
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in benchmark_items)
    }
    flagged_ids = set(
        values(
            queries.benchmark_contamination(spark, typical_tables).where(
                "contaminated"
            ),
            "doc_id",
        )
    )
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids - contaminated_ids) <= 2
    )
