"""Tests for SpotSigs fingerprinting and matching against a set-based Python reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.builders import rows
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
)
from trendlens.llm.spotsigs import STOP_WORDS, SpotSigs, jaccard_similarity


def expected_signatures(text, chain=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word not in STOP_WORDS
    ]
    signatures = {
        (
            words[pos - 1] if pos else None,
            *(words[n] for n in content_positions[i::distance][:chain]),
        )
        for i, pos in enumerate(content_positions)
        if pos == 0
        or words[pos - 1] in STOP_WORDS
        or len(content_positions) == len(words)
    }
    return frozenset(signatures or ([text] if text else []))


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_fingerprints_match_iff_signatures_match(spark, chain, distance):
    sentence = "The rally at a campaign in the state was loud"
    texts = [
        None,
        "",
        "?!",
        "of the",
        "solo",
        "no common words here",
        sentence,
        sentence.upper(),
    ]
    texts += [
        f"{sentence} and long",
        "Der Hund und die Katze",
        generate_text(random.Random(1), 3000),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    fingerprints_df = SpotSigs(chain=chain, distance=distance).fingerprint(docs_df)
    actual = rows(fingerprints_df, "doc_id", "signatures", "fingerprint")
    expected = [expected_signatures(text, chain, distance) for text in texts]
    assert [len(signatures) for _, signatures, _ in actual] == list(map(len, expected))
    for (a, signatures_a, fingerprint_a), (
        b,
        signatures_b,
        fingerprint_b,
    ) in combinations(actual, 2):
        assert len(set(signatures_a) & set(signatures_b)) == len(
            expected[a] & expected[b]
        )
        assert (fingerprint_a == fingerprint_b) == (expected[a] == expected[b])


def test_fingerprint_does_not_truncate_long_text(spark):
    long_text = generate_text(random.Random(2), 200_000)
    docs_df = make_documents_df(
        spark, [(None, long_text), (None, long_text), (1, f"{long_text} the very end")]
    )
    original, duplicate, extended = rows(
        SpotSigs().fingerprint(docs_df), "doc_id", "fingerprint"
    )
    assert original == duplicate and original[1] != extended[1]


def test_jaccard_similarity_applies_length_filter(spark):
    pairs = [
        ([], []),
        ([], [1]),
        ([1, 2, 3], [2, 3, 4]),
        ([1], [1, 2]),
        ([1], [1, 2, 3]),
    ]
    pairs_df = table(spark, "a array<int>, b array<int>", pairs)
    similarities = pairs_df.select(
        jaccard_similarity(col("a"), col("b"), 0.5)
    ).collect()
    assert [value for (value,) in similarities] == [1, 0, 0.5, 0.5, 0]


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_match_finds_all_edges_between_equivalence_classes(spark, threshold):
    rng = random.Random(3)
    texts, footer = [None, ""], generate_text(rng, 15)
    for num_words in (20, 40, 80, 160):
        original = generate_text(rng, num_words)
        texts += [original] * 3 + [
            original[: rng.randrange(len(original))] for _ in range(6)
        ]
        texts += [
            f"{replace_random_words(rng, original, rng.randrange(12))} {footer}"
            for _ in range(10)
        ]
    signature_sets = [expected_signatures(text) for text in texts]
    class_ids = [signature_sets.index(signatures) for signatures in signature_sets]
    scored_pairs = [
        (
            a,
            b,
            len(signature_sets[a] & signature_sets[b])
            / len(signature_sets[a] | signature_sets[b]),
        )
        for a, b in combinations(sorted(set(class_ids)), 2)
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (2, texts[2]), (None, texts[2])]
    )
    members_df, edges_df = SpotSigs().match(docs_df, threshold)
    assert rows(members_df) == [(None, None), *enumerate(class_ids)]
    assert (
        rows(edges_df) == [pair for pair in scored_pairs if pair[2] >= threshold] != []
    )


def test_handles_empty_input_and_fingerprints_without_shuffle_or_python_udfs(
    spark, capsys
):
    members_df, edges_df = SpotSigs().match(make_documents_df(spark, []))
    assert rows(members_df) == rows(edges_df) == []
    SpotSigs().fingerprint(spark.range(1).selectExpr("string(id) AS text")).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
