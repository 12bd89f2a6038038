"""Tests for distributed suffix-sort deduplication against a brute-force set of all byte windows."""

from __future__ import annotations

import random
import re
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm.texts import make_documents_df, replace_random_words, generate_text
from trendlens.llm import suffix_dedup, suffix_runs
from trendlens.llm.loser_tree import merge_runs
from trendlens.llm.suffix_dedup import SortLimits, remove_repeats
from trendlens.operators import joins

NO_HOT_ANCHORS = np.empty(0, np.int64)


def with_lcp_lengths(strings):
    return [
        (len(commonprefix(pair)), pair[1]) for pair in pairwise([b"", *sorted(strings)])
    ]


def brute_force_remove_repeats(docs, window):
    seen = set()
    for doc_id, text in sorted(docs):
        content = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(content))
        for offset in range(len(content) - window + 1):
            if content[offset : offset + window] in seen:
                keep_mask[offset : offset + window] = bytes(window)
            seen.add(content[offset : offset + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        yield doc_id, len(content), keep_mask.count(0), spans, bytes(
            compress(content, keep_mask)
        )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text("ab\0", max_size=6).map(str.encode)), max_size=9))
def test_loser_tree_merges_runs_with_lcp_lengths(runs):
    encoded_runs = [
        [(lcp, string[lcp:], string) for lcp, string in with_lcp_lengths(r)]
        for r in runs
    ]
    expected = with_lcp_lengths(string for run in runs for string in run)
    assert list(merge_runs(encoded_runs)) == [
        (lcp, string, string) for lcp, string in expected
    ]


@pytest.mark.parametrize(
    "window, limits",
    [
        (100, SortLimits()),
        (100, SortLimits(30, merge_suffixes=30, fan_out=4, probe_every=1)),
        (100, SortLimits(10, fan_out=8, probe_every=1)),
        (33, SortLimits()),
    ],
)
def test_remove_repeats_matches_brute_force(spark, window, limits):
    rng = random.Random(window)
    original = generate_text(rng, 300, "de")
    boilerplate = generate_text(rng, 13)
    long_text = generate_text(rng, 16_000)
    window_text = "".join(rng.choices("abcdefgh", k=window))
    texts = [
        None,
        "",
        "short",
        "short",
        window_text,
        window_text,
        window_text[1:],
        f"<{window_text[:-1]}>",
        f"<{window_text}>",
    ]
    texts += [
        original,
        original,
        *(
            replace_random_words(rng, original, num_edits)
            for num_edits in (1, 5, 20, 60)
        ),
    ]
    texts += [
        f"{generate_text(rng, 3)} {boilerplate} {generate_text(rng, 3)}"
        for _ in range(150)
    ]
    texts += ["a" * 3000, "ab" * 400, "\0" * 150, "\0" * 99 + "x", "梦" * 70]
    texts += [long_text, long_text[48_000:51_000]]
    texts += ["".join(rng.choices("a\0", [15, 1], k=900)) for _ in range(4)]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = rows(remove_repeats(make_documents_df(spark, docs), window, limits))
    assert actual == list(brute_force_remove_repeats(docs, window))


@pytest.mark.parametrize("size", [1, 25, 10_000])
def test_merge_yields_same_sorted_batches_regardless_of_input_order(size):
    rng = random.Random(5)
    passage = generate_text(rng, 40)
    chunks = [
        (n, 0, f"{generate_text(rng, 200)} {passage}".encode()) for n in range(12)
    ]
    runs = [
        suffix_runs.sort([suffix_runs.sample([chunk], 100, NO_HOT_ANCHORS)])
        for chunk in chunks
    ]

    def get_sorted_suffixes(run):
        positions = run.entries[["doc_id", "anchor"]].tolist()
        return sorted(zip(map(bytes, run.heads), map(bytes, run.leads), positions))

    def merge_into_batches(input_runs):
        merger = suffix_runs.RunMerger(100)
        for run in input_runs:
            merger.add(suffix_runs.front_code(run))
        return [get_sorted_suffixes(batch) for batch in merger.stretches(size)]

    batches = merge_into_batches(runs)
    assert batches == merge_into_batches(runs[::-1]) and merge_into_batches([]) == []
    assert [suffix for batch in batches for suffix in batch] == get_sorted_suffixes(
        suffix_runs.sort(runs)
    )
    assert max(map(len, batches)) <= size + len(runs)
    anchors = [
        {head[: suffix_runs.ANCHOR_BYTES] for head, *_ in batch} for batch in batches
    ]
    assert all(left.isdisjoint(right) for left, right in pairwise(anchors))


def test_sparse_suffix_sample_covers_each_window_once():
    text = random.Random(6).randbytes(200_000)
    entries = suffix_runs.sample([(1, 0, text)], 100, NO_HOT_ANCHORS).entries
    assert (entries["lead"] + entries["head"] - 99).sum() == len(text) - 99
    assert len(entries) < len(text) / 41


def test_hot_anchor_windows_are_spread_across_partition_keys():
    rng = random.Random(3)
    boilerplate = generate_text(rng, 12)
    chunks = [
        (
            n,
            0,
            f"{generate_text(rng, 20)} {boilerplate} {generate_text(rng, 20)}".encode(),
        )
        for n in range(300)
    ]

    def find_hot_keys(hot_anchors):
        partition_keys = suffix_runs.partition_keys(
            suffix_runs.sample(chunks, 100, hot_anchors), hot_anchors
        )
        keys, counts = np.unique(partition_keys, return_counts=True)
        return keys[counts > 40]

    hot_anchors = find_hot_keys(NO_HOT_ANCHORS)
    assert len(hot_anchors) > 0 and len(find_hot_keys(hot_anchors)) == 0


def test_deduplicates_doc_ids_and_leaves_null_id_documents_unchanged(spark):
    text = generate_text(random.Random(4), 40)
    docs_df = make_documents_df(
        spark, [(1, text), (1, text), (1, None), (2, text), (None, text)]
    )
    text_bytes = text.encode()
    assert rows(remove_repeats(docs_df), "doc_id", "kept") == [
        (None, text_bytes),
        (1, text_bytes),
        (2, b""),
    ]


def test_result_is_unchanged_when_removals_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(suffix_dedup, "_SIEVE_CELLS", 2)
    rng = random.Random(7)
    passage = generate_text(rng, 30)
    docs = [
        (n, generate_text(rng, 20) + passage * (n % 3 == 0)) for n in range(-100, 100)
    ]
    null_id_row, *actual = rows(
        remove_repeats(make_documents_df(spark, [*docs, (None, passage)]))
    )
    assert actual == list(brute_force_remove_repeats(docs, 100))
    assert null_id_row == (None, len(passage), 0, [], passage.encode())


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(make_documents_df(spark, []))) == []
