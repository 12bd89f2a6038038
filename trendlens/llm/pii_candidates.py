"""Generate candidate PII spans and their features as a single column expression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from trendlens.functions.arrays import let, scan_left
from trendlens.llm import pii_formats as formats

_CONTEXT_CHARS = 32


@cache
def candidates(column: str) -> Column:
    """Return candidate spans with ``kind``, ``start``, ``end``, ``is_base`` and ``features``.

    Offsets are 0-based code point positions and ``end`` is exclusive. Null text has no candidates.
    The expression is slow to build, so it is cached and shared by training and detection.
    """
    text = col(column)

    def search_lines(lines: Column) -> Column:
        def search_line(line: Column, offset: Column) -> Column:
            return when(
                formats.may_contain_pii(line), _find_matches(line, offset)
            ).otherwise(array())

        return flatten(
            zip_with(
                lines, _offsets(transform(lines, _length_with_newline)), search_line
            )
        )

    def to_candidate(match: Column) -> Column:
        return struct(
            match.kind.alias("kind"),
            match.start.alias("start"),
            (match.start + F.length(match.value)).alias("end"),
            match.is_base.alias("is_base"),
            when(~match.is_base, _extract_features(match)).alias("features"),
        )

    matches = F.filter(
        let(split(text, "\n"), search_lines),
        lambda match: ~match.is_base | formats.is_valid(match.kind, match.value),
    )
    return when(
        formats.may_contain_pii(text), transform(matches, to_candidate)
    ).otherwise(array())


def _length_with_newline(line: Column) -> Column:
    return F.length(line) + 1


def _offsets(lengths: Column) -> Column:
    return scan_left(lengths, lambda total, length: total + length)


def _find_matches(line: Column, offset: Column) -> Column:
    """Run every pattern on a line, deriving offsets and context from the gaps between matches."""
    patterns = [(*pattern, True) for pattern in formats.BASE_PATTERNS]
    patterns += [(*pattern, False) for pattern in formats.LOOSE_PATTERNS]

    def scan(kind: str, pattern: str, is_base: bool) -> Column:
        result = struct(
            lit(kind).alias("kind"),
            lit(is_base).alias("is_base"),
            regexp_extract_all(line, lit(pattern), 0).alias("texts"),
            split(line, pattern).alias("gaps"),
        )
        return when(line.rlike(pattern), result)

    def locate_matches(result: Column) -> Column:
        def build_match(value: Column, i: Column, ends: Column) -> Column:
            return struct(
                result.kind.alias("kind"),
                result.is_base.alias("is_base"),
                (offset + ends[i + 1] - F.length(value)).alias("start"),
                value.alias("value"),
                lower(right(result.gaps[i], lit(_CONTEXT_CHARS))).alias("before"),
                left(result.gaps[i + 1], lit(2)).alias("after"),
            )

        lengths = transform(
            result.texts, lambda text, i: F.length(result.gaps[i]) + F.length(text)
        )
        return let(
            _offsets(lengths),
            lambda ends: transform(
                result.texts, lambda value, i: build_match(value, i, ends)
            ),
        )

    results = F.filter(
        array(*(scan(*pattern) for pattern in patterns)), lambda r: r.isNotNull()
    )
    return flatten(transform(results, locate_matches))


def _extract_features(match: Column) -> Column:
    value = match.value
    left_context = match.before
    length = F.length(match.value)
    has_kind_keyword = lit(False)
    for kind, keywords in formats.CONTEXT_KEYWORDS.items():
        has_kind_keyword |= (match.kind == kind) & _has_preceding_keyword(
            left_context, keywords
        )
    format_features = [
        *(match.kind == kind for kind in formats.KINDS),
        formats.is_valid(match.kind, value),
        length,
        *(
            regexp_count(value, lit(f"[{chars}]"))
            for chars in ("0-9", "a-z", "A-Z", *" .:-")
        ),
        value.rlike(r"^\+|[\[(@]"),
        value.startswith("0"),
        value.rlike("^(AKIA|gh[pousr]_|sk-|xox[bp]-)"),
    ]
    context_features = [
        has_kind_keyword,
        _has_preceding_keyword(left_context, formats.NON_PII_KEYWORDS),
        left_context.rlike(r"""[=:] ?["']?$"""),
        left_context.rlike(r"\d[ .,/-]?$"),
        match.after.rlike(r"^[ .,/-]?\d"),
    ]
    return array(
        *(feature.cast("int") for feature in format_features + context_features)
    )


def _has_preceding_keyword(context: Column, keywords: Sequence[str]) -> Column:
    """Check whether any keyword appears in the last three words before a match."""
    return context.rlike(
        rf"(?<!\p{{L}})({'|'.join(keywords)})(\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
    )
