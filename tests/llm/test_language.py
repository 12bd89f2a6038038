"""Tests for language identification and filtering on held-out texts."""

from __future__ import annotations

import random

import pytest

from tests.builders import rows
from tests.llm.texts import (
    SYLLABLES,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    table,
)
from trendlens.llm.language import BloomFilterConfig, LanguageFilters


def make_labelled_df(spark, records):
    return add_conflicting_columns(table(spark, "text string, lang string", records))


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    records = [
        (generate_text(rng, 100, lang), lang)
        for lang in [*SYLLABLES, "en"]
        for _ in range(30)
    ]
    mislabelled = (generate_text(rng, 100, "de"), "en")
    return make_labelled_df(
        spark, [*records, mislabelled, (None, "xx"), ("12", "yy"), ("words", None)]
    )


@pytest.fixture(scope="module")
def filters(training):
    return LanguageFilters.learn(training)


def test_identifies_language_of_held_out_texts(spark, filters):
    rng = random.Random(2)
    records = [
        (generate_text(rng, size, lang), lang)
        for lang in SYLLABLES
        for size in (3, 10, 200)
    ]
    records += [(generate_text(rng, 20, "de").upper(), "de")] * 2
    records += [
        (generate_text(rng, 30_000, "en") + generate_text(rng, 60_000, "ru"), "ru")
    ]
    actual = rows(
        filters.identify(make_labelled_df(spark, records)), "lang", "lang_pred", "score"
    )
    assert len(actual) == len(records) and sorted(filters.languages) == sorted(
        SYLLABLES
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in actual
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, filters
):
    docs = make_documents_df(
        spark, [(None, None), (1, ""), (2, "12 ?! 🏳"), (3, "梦梦梦")]
    )
    assert rows(filters.identify(docs), "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in (None, 1, 2)),
        (3, "en", 0),
    ]


def test_score_corrects_for_false_positives_in_saturated_bloom_filter(spark, training):
    saturated_filters = LanguageFilters.learn(
        training, shape=BloomFilterConfig(cell_bits=10, probes=1)
    )
    assert saturated_filters.false_positive_rates.min() > 0.3
    unknown_script_text = "".join(
        random.Random(3).choices([chr(0x4E00 + n) for n in range(2000)], k=5000)
    )
    assert (
        rows(
            saturated_filters.identify(
                make_documents_df(spark, [(1, unknown_script_text)])
            ),
            "score",
        )[0][0]
        < 0.05
    )


def test_supports_more_than_eight_languages(spark):
    docs = make_labelled_df(
        spark, [(chr(ord("a") + n) * 9, f"l{n}") for n in range(20)]
    )
    actual = rows(LanguageFilters.learn(docs).identify(docs), "lang", "lang_pred")
    assert [predicted for _, predicted in actual] == [lang for lang, _ in actual]


def test_filtering_keeps_known_languages_and_fills_missing_labels(spark, filters):
    text = generate_text(random.Random(4), 30, "de")
    docs = make_labelled_df(
        spark, [(text, None), (text, "old"), ("梦梦梦", "en"), (None, "en")]
    )
    filtered_df = filters.keep_identified(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "lang", "score") == [("de", "extra"), ("old", "extra")]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_labelled_df(
        spark, [(text, None) for text in ("words", "梦", "12 ?!", "", None)]
    )
    filtered_df = LanguageFilters.learn(docs).keep_identified(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "text", "lang") == [("words", None), ("梦", None)]


def test_handles_empty_documents_or_training_data(spark, filters):
    assert rows(filters.identify(make_documents_df(spark, []))) == []
    untrained_filters = LanguageFilters.learn(make_labelled_df(spark, []))
    assert rows(
        untrained_filters.identify(make_documents_df(spark, [(1, "a")])), "lang_pred"
    ) == [("und",)]
