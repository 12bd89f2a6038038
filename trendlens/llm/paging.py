"""Paged substring extraction, for taking many substrings of a long text in linear time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    regexp_extract_all,
    sequence,
    substring,
    transform,
)

_PAGE_SIZE = 512


def split_into_pages(text: Column) -> Column:
    """Split text into fixed-size pages so ``paged_substring`` need not scan from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a paged text, using 0-based code point offsets."""
    page_indices = sequence(
        (start / _PAGE_SIZE).cast("int"), (end / _PAGE_SIZE).cast("int")
    )
    page_text = array_join(transform(page_indices, lambda index: get(pages, index)), "")
    return substring(page_text, start % _PAGE_SIZE + 1, end - start)
