"""Test that each pipeline stage removes the test data it targets and nothing else."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_cjk_texts, prose, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.rows import table
from tillhouse.sources.batch_inputs import BatchInputChangedError

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = prose(100, 60)
OTHER_PASSAGE = prose(101, 60)
QUESTION = prose(102, 20)


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "xx"
) -> tuple:
    return doc_id, text, lang, None, text and len(text) or None


CLEAN_DOCS = [
    make_document(1, f"{prose(1, 200)} {PASSAGE}"),
    make_document(2, f"{OTHER_PASSAGE}\n{prose(2, 5000)}"),
    *[make_document(3, prose(3, 80), lang=None)] * 2,
    make_document(None, prose(4, 80)),
]
UNKNOWN_LANGUAGE_DOCS = [
    make_document(10, None),
    make_document(11, ""),
    make_document(12, "1 2 3"),
    make_document(13, "qqq xzx wyw", lang=None),
]
NEAR_DUPLICATE_DOC = make_document(20, f"{prose(1, 200)} {PASSAGE} ba")
QUOTING = make_document(30, f"{prose(5, 90)}\n{PASSAGE} bané")
SHORTENED = make_document(30, f"{prose(5, 90)}\nbané")
REPEATED_PASSAGES_DOC = make_document(31, f"{PASSAGE} {OTHER_PASSAGE}")
CONTAMINATED_DOC = make_document(40, f"{prose(6, 50)} {QUESTION.upper()}")
ALL_DOCS = [
    *CLEAN_DOCS,
    *UNKNOWN_LANGUAGE_DOCS,
    NEAR_DUPLICATE_DOC,
    QUOTING,
    REPEATED_PASSAGES_DOC,
    CONTAMINATED_DOC,
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    table(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("name", "removed", "added"),
    [
        ("language_id", UNKNOWN_LANGUAGE_DOCS, []),
        ("near_duplicates", [NEAR_DUPLICATE_DOC], []),
        (
            "substring_dedup",
            [NEAR_DUPLICATE_DOC, QUOTING, REPEATED_PASSAGES_DOC],
            [make_document(20, "ba"), SHORTENED],
        ),
        ("decontamination", [CONTAMINATED_DOC], []),
    ],
)
def test_stage_changes_only_targeted_documents(spark, data_dir, name, removed, added):
    stage = dict(corpus_pipeline.STAGES)[name]
    expected = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [row for row in ALL_DOCS if row not in removed] + added,
        )
    )
    actual = stage(
        spark,
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, ALL_DOCS)),
        data_dir,
    )
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual, expected)


def test_packing_emits_end_token_for_null_and_empty_texts(spark, data_dir):
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, UNKNOWN_LANGUAGE_DOCS[:2])
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert_rows_equal(
        packed_df.select("doc_id", "token_ids"), [(10, b"\1\0\0\0"), (11, b"\1\0\0\0")]
    )


@pytest.mark.parametrize("letters", [800_000, 1_050_000])
def test_language_filter_keeps_large_alphabet_documents_as_corpus_grows(
    spark, data_dir, letters
):
    clean_rows = [
        *CLEAN_DOCS,
        *(
            make_document(100 + n, text, "zh")
            for n, text in enumerate(generate_cjk_texts(letters // 1000))
        ),
    ]
    actual = corpus_pipeline.keep_known_languages(
        spark,
        table(spark, DOCUMENTS_SCHEMA, clean_rows + UNKNOWN_LANGUAGE_DOCS),
        data_dir,
    )
    assert actual.count() == len(clean_rows)
    assert_rows_equal(actual, clean_rows)


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark, data_dir):
    unlabelled_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(1, "text", None), make_document(2, "12", None)],
    )
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, data_dir),
        [make_document(1, "text", None)],
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [(ALL_DOCS, [*CLEAN_DOCS, SHORTENED]), ([], [])]
)
def test_pipeline_packs_documents_that_pass_all_stages(spark, data_dir, rows, kept):
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    expected = corpus_pipeline.pack_sequences(
        spark, table(spark, DOCUMENTS_SCHEMA, kept), data_dir
    )
    piece_columns = ["doc_id", "piece", "token_ids"]
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).select(piece_columns),
        expected.select(piece_columns),
    )


def test_failed_run_resumes_after_last_completed_stage_and_rejects_changed_input(
    spark, data_dir, target, monkeypatch
):
    started_stages = []

    def drop_null_ids(spark, docs, sf_dir):
        started_stages.append("first")
        return docs.dropna(subset="doc_id")

    def fail_once_while_writing(spark, docs, sf_dir):
        started_stages.append("second")
        return docs.where(
            F.assert_true(
                F.lit(len(started_stages) > 2) | (docs.doc_id < 3), F.lit("stopped")
            ).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_null_ids), ("second", fail_once_while_writing)],
    )
    table(spark, DOCUMENTS_SCHEMA, CLEAN_DOCS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, target)
    for _ in range(2):
        assert_rows_equal(corpus_pipeline.run(spark, data_dir, target), CLEAN_DOCS[:-1])
    assert started_stages == ["first", "second", "second"]

    table(spark, DOCUMENTS_SCHEMA, [CONTAMINATED_DOC]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(BatchInputChangedError):
        corpus_pipeline.run(spark, data_dir, target)
