"""Merging front-coded sorted runs with an LCP-aware loser tree (Bingmann et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = (-1, b"", None)


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes, int]]],
) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of ``(lcp, suffix, tag)`` into one sequence of ``(lcp, string, tag)``.

    ``lcp`` is the length of a string's longest common prefix (LCP) with the previous string, and
    ``suffix`` is the remainder. Each node stores the LCP of its loser and winner. Along the
    previous winner's path, all LCPs are relative to that winner, so the longer LCP wins without a
    byte comparison. Bytes are compared only when the LCPs are equal, starting after the prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    iterators = [iter(run) for run in runs] + [iter(())] * (n_leaves - len(runs))
    paths = [
        [(n_leaves + leaf) >> level for level in range(1, n_leaves.bit_length())]
        for leaf in range(n_leaves)
    ]
    # Start each run with an untagged empty sentinel, with the left child winning at every node.
    strings = [b""] * n_leaves
    tags = [None] * n_leaves
    lcps = [0] * n_leaves
    losers = [0] * n_leaves
    for leaf in range(1, n_leaves):
        losers[(n_leaves + leaf) // (2 * (leaf & -leaf))] = leaf

    winner = 0
    while True:
        lcp, suffix, tags[winner] = next(iterators[winner], _EXHAUSTED)
        strings[winner] = strings[winner][:lcp] + suffix
        for node in paths[winner]:
            loser_lcp = lcps[node]
            if loser_lcp < lcp:
                continue
            if loser_lcp > lcp:
                lcps[node], lcp = lcp, loser_lcp
                losers[node], winner = winner, losers[node]
            elif lcp >= 0:
                winner_string = strings[winner]
                loser_string = strings[losers[node]]
                pos = lcp
                try:
                    while winner_string[pos] == loser_string[pos]:
                        pos += 1
                    should_swap = loser_string[pos] < winner_string[pos]
                except IndexError:
                    should_swap = len(loser_string) < len(winner_string)
                lcps[node] = pos
                if should_swap:
                    losers[node], winner = winner, losers[node]
        if lcp < 0:
            return
        if tags[winner] is not None:
            yield lcp, strings[winner], tags[winner]
