"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.texts import make_documents_df, replace_random_words, generate_text
from trendlens.llm import minhash
from trendlens.llm.minhash import drop_near_duplicates, find_near_duplicates
from trendlens.llm.shingles import Similarity, minhash_signature
from trendlens.operators import joins


def brute_force_near_duplicates(docs, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in docs:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in sorted(shingles)]


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    match_rates = []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size + size // 4, dtype=np.uint64)
        left = np.sort(hashes[:size])
        right = np.sort(hashes[-size:])
        match_rates.append((minhash_signature(left) == minhash_signature(right)).mean())
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.015)


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "Two words",
        "two\tWORDS",
        "two",
        "É a b",
        "é a b",
        "a\xa0b c",
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        "ab " * 50,
        "ab " * 9,
    ]
    threshold_words = [f"w{n}" for n in range(22)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:19]),
        " ".join(threshold_words[4:]),
    ]
    for _ in range(6):
        original = generate_text(rng, 120)
        texts += [original] * 3 + [
            replace_random_words(rng, original, rng.randrange(6)) for _ in range(12)
        ]
    for _ in range(20):
        texts.append(replace_random_words(rng, texts[-1], 2))
    docs = assign_random_ids(rng, texts)
    actual = rows(
        find_near_duplicates(make_documents_df(spark, docs), Similarity(3, 85))
    )
    assert actual == brute_force_near_duplicates(docs, 3, 85)


def test_finds_all_duplicates_when_bucket_hubs_have_no_matches(spark, monkeypatch):
    monkeypatch.setattr(
        Similarity, "buckets", lambda self, sets: np.zeros((len(sets), 1), int)
    )
    monkeypatch.setattr(minhash, "BLOCK_WEIGHT", 4000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(2)
    originals = [generate_text(rng, 100) for _ in range(25)]
    docs = list(
        enumerate(
            originals + [replace_random_words(rng, text, 1) for text in originals[5:]]
        )
    )
    assert rows(
        find_near_duplicates(make_documents_df(spark, docs))
    ) == brute_force_near_duplicates(docs, 5, 80)


def test_large_duplicate_group_is_split_into_small_tiles(spark, monkeypatch):
    tile_sizes = []

    def spy_salted_join(assignments_df, *args, **kwargs):
        tile_sizes.extend(
            count for _, count in rows(assignments_df.groupBy("tile").count())
        )
        return joins.salted_join(assignments_df, *args, **kwargs)

    monkeypatch.setattr(minhash, "salted_join", spy_salted_join)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 3)
    original = generate_text(random.Random(4), 400)
    docs = make_documents_df(spark, [(n, f"{original} w{n}") for n in range(600)])
    assert rows(find_near_duplicates(docs), "component_id") == [(0,)] * 600
    assert max(tile_sizes) < 80


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(3), 50)
    docs = make_documents_df(
        spark, [(2, text), (2, text), (7, text), (None, text), (3, None), (4, None)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 2, 3, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(make_documents_df(spark, []))) == []
