"""Test quality scoring and language identification on synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_cjk_texts,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.rows import table, values
from tillhouse.llm.boosting import GradientBoosting
from tillhouse.llm.language_id import (
    LanguageTable,
    fit_language_filters,
    with_languages,
)
from tillhouse.llm.quality import (
    fit_quality_model,
    compute_text_statistics,
    with_quality_scores,
)

LABELS = "doc_id bigint, quality int"
LABELLED = "text string, lang string"
# More languages than fit in a single filter plane.
ONSETS = "bd fg kl mn pr st vz жш λπ 汉字".split()
SYLLABLES = {
    f"l{n}": " ".join(a + b for a in onsets for b in "aéi")
    for n, onsets in enumerate(ONSETS)
}


def test_boosting_learns_feature_interaction_and_matches_manual_traversal():
    samples = np.random.default_rng(6).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(int)
    model = GradientBoosting().fit(samples[:2000], labels[:2000])
    assert np.mean((model.predict(samples[2000:]) > 0.5) == labels[2000:]) > 0.97

    log_odds = model.bias
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        log_odds += leaves[node - len(features)]
    assert model.predict(samples[:1])[0] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_computes_text_statistics():
    statistics = compute_text_statistics(
        pa.array([None, "Go go go.\n\n#1 #1\n#1 #1", ""])
    )
    assert not any(feature[0] or feature[2] for feature in statistics.values())
    expected = {"bytes": 22, "digits": 4 / 22, "words": 7, "word_repeated": 3 / 7}
    expected |= {"lines": 3, "line_same_as_last": 1 / 3}
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_quality_model_trains_on_bounded_sample_of_dirty_labels(spark):
    def make_text(seed: int) -> str:
        return prose(seed, 40) + "." if seed % 2 else f"{prose(seed, 1)} $$$ " * 20

    docs = make_documents_df(
        spark,
        [*((n, make_text(n)) for n in [*range(200), 7]), (None, "x"), (200, None)],
    )
    labels = table(
        spark,
        LABELS,
        [
            *((n, n % 2) for n in range(201)),
            (3, None),
            (None, 1),
            (5, 1),
            (6, 9),
            (999, 0),
        ],
    )
    model = fit_quality_model(with_conflicting_columns(docs), labels, max_rows=120)
    unseen_df = with_conflicting_columns(
        make_documents_df(
            spark, enumerate([make_text(1001), make_text(1002), *EDGE_CASE_TEXTS])
        )
    )
    good, bad, null, empty, *others = values(
        with_quality_scores(unseen_df, model), "score"
    )
    assert (
        good > 0.9 > 0.1 > bad
        and null == empty
        and all(0 <= score <= 1 for score in [null, *others])
    )


def test_quality_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(make_documents_df(spark, []), table(spark, LABELS, []))
    assert values(
        with_quality_scores(make_documents_df(spark, [(None, "a"), (1, None)]), model),
        "score",
    ) == [0.5, 0.5]
    assert with_quality_scores(make_documents_df(spark, []), model).collect() == []


def test_identifies_language_of_unseen_texts_and_handles_edge_cases(spark):
    rows = [
        (prose(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    # One document is mislabelled, and some provide no usable training data.
    rows += [
        (prose(1, 100, SYLLABLES["l1"]), "l0"),
        (None, "l0"),
        ("123", "digits"),
        (prose(1, 50), None),
        rows[0],
    ]
    filters = fit_language_filters(
        with_conflicting_columns(table(spark, LABELLED, rows), "gram"), slot_bits=16
    )
    assert filters.languages == tuple(SYLLABLES)

    texts = [
        prose(99, 5000 if lang == "l0" else 12, syllables).upper()
        for lang, syllables in SYLLABLES.items()
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts + EDGE_CASE_TEXTS]),
        "lang_pred",
    )
    scored_rows = with_languages(docs, filters).collect()
    assert [row.lang_pred for row in scored_rows[:10]] == list(SYLLABLES) and min(
        row.score for row in scored_rows[:10]
    ) > 0.9
    for row in scored_rows[10:]:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score < 0.3
    assert [
        filters.predict(pa.array([row.text], pa.string()))[0]["score"].as_py()
        for row in scored_rows
    ] == [row.score for row in scored_rows]


def test_prediction_corrects_for_false_positives_of_saturated_filter(spark):
    rich_syllables = " ".join(a + b for a in "cdf" for b in "ou")
    filters = fit_language_filters(
        table(
            spark,
            LABELLED,
            [(prose(1, 3000, rich_syllables), "rich"), ("ba " * 9, "poor")],
        ),
        7,
    )
    assert filters.false_positives[1] > 0.5
    mixed_text = "ba " * 600 + prose(2, 500, "qw er ty xz hj kl mn")
    assert filters.predict(pa.array([mixed_text]))[0]["lang_pred"].as_py() == "poor"


def test_filter_size_scales_to_fit_all_rare_ngrams(spark):
    texts = generate_cjk_texts(1050)
    filters = fit_language_filters(
        table(spark, LABELLED, [(text, "zh") for text in texts])
    )
    assert set(filters.predict(pa.array(texts)).field("score").to_pylist()) == {1}
    assert filters.false_positives[0] < 0.015


def test_falls_back_to_lookup_table_when_model_is_too_large_to_broadcast(
    spark, monkeypatch, as_if_large
):
    texts = generate_cjk_texts(1050)
    labelled_df = table(
        spark,
        LABELLED,
        [*((text, "zh") for text in texts), ("ba ne", "aa"), ("ba lo", "bb")],
    )
    filters = fit_language_filters(labelled_df)
    monkeypatch.setattr("tillhouse.llm.language_id._MOST_MODEL_BYTES", 2**21)
    lookup_table = fit_language_filters(labelled_df)
    assert isinstance(lookup_table, LanguageTable)

    expected_rows = [
        *((text, "zh", 1.0) for text in texts),
        *[("LO lo ba qq", "bb", 3 / 8)] * 2,
        ("ba", "aa", 0.5),
    ]
    expected_rows += [
        ("qq", "aa", 0.0),
        ("12", "und", 0.0),
        ("", "und", 0.0),
        (None, "und", 0.0),
    ]
    expected = with_conflicting_columns(
        table(spark, "text string, lang_pred string, share double", expected_rows),
        "digest",
    )
    expected = expected.withColumn("score", expected.share).drop("share")
    actual = with_languages(
        with_conflicting_columns(expected, "lang_pred"), lookup_table
    )
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual, expected)
    assert_rows_equal(with_languages(expected, filters), expected)
    assert with_languages(
        make_documents_df(spark, [(1, None)]), lookup_table
    ).collect() == [(1, None, "und", 0.0)]
    assert with_languages(make_documents_df(spark, []), lookup_table).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(table(spark, LABELLED, []))
    assert with_languages(
        make_documents_df(spark, [(1, "text")]), filters
    ).collect() == [(1, "text", "und", 0.0)]
    assert with_languages(make_documents_df(spark, []), filters).collect() == []
