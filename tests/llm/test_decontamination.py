"""Tests for winnowing-based decontamination against a brute-force search of all word windows."""

from __future__ import annotations

import random
import re

import pytest

from tests.builders import sort_nulls_first, rows
from tests.llm.texts import (
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    table,
)
from trendlens.llm.decontamination import drop_contaminated, find_contamination
from trendlens.operators import joins


def items(spark, records):
    return add_conflicting_columns(table(spark, "item_id bigint, text string", records))


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(docs, benchmark):
    item_ids_by_window = {}
    for item_id, text in benchmark:
        if words := tokenize_words(text):
            for start in range(max(len(words) - 9, 1)):
                item_ids_by_window.setdefault(words[start : start + 10], set()).add(
                    item_id
                )
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for width in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - width + 1):
                if matched_ids := item_ids_by_window.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        )


@pytest.mark.parametrize("gram_words, broadcast", [(6, True), (2, False)])
def test_contamination_matches_brute_force(spark, monkeypatch, gram_words, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(gram_words)

    def generate_repetitive_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" _\n,") for _ in range(n_words)
        )

    leaked_text = generate_text(rng, 30)
    benchmark = [
        (n, generate_repetitive_text(size))
        for n, size in enumerate([0, 7, 9, 10, 11, 25, 40])
    ]
    benchmark += [(10, leaked_text), (10, leaked_text), (11, None), (12, "Lone")]
    benchmark += [(None, "É b"), (13, "z " * 30)]
    docs = [(n, generate_repetitive_text(rng.randrange(60))) for n in range(150)]
    docs += [
        (200, None),
        (201, ""),
        (202, "?!"),
        (203, "alone, LONE"),
        (None, "é b É b"),
        docs[5],
    ]
    docs += [
        (5, leaked_text),
        (204, "z " * 500),
        (205, f"{generate_text(rng, 80_000)} {leaked_text}"),
    ]

    report_df = find_contamination(
        make_documents_df(spark, docs), items(spark, benchmark), 10, gram_words
    )
    actual = rows(report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == sort_nulls_first(brute_force_contamination(docs, benchmark))
    assert 20 < sum(row[-1] for row in actual) < 150


def test_drops_only_contaminated_rows(spark):
    benchmark = items(spark, [(1, "one two three")])
    records = [
        (1, "One, two; three one two three"),
        (1, "one two"),
        (None, "x one two three"),
    ]
    docs = make_documents_df(spark, [*records, (2, None), (2, None)])
    spans = rows(
        find_contamination(docs, benchmark).filter("contaminated"), "doc_id", "spans"
    )
    assert spans == [(None, [{"start": 1, "end": 4}]), (1, [{"start": 0, "end": 6}])]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text") == [(1, "one two"), (2, None), (2, None)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        rows(find_contamination(make_documents_df(spark, []), items(spark, [(1, "a")])))
        == []
    )
    report_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), items(spark, [])
    )
    assert rows(report_df, "n_words", "contaminated") == [(2, False)]
