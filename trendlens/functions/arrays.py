"""Array expressions that scale near-linearly with array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def scan_left(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return a prefix scan of an integer array: the initial 0, then the accumulator after each value.

    Results are accumulated in blocks because each append copies the array.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        def append_result(acc: Column, value: Column) -> Column:
            return array_append(acc, merge(element_at(acc, -1), value))

        return F.slice(aggregate(block, array(initial), append_result), 2, _BLOCK_SIZE)

    def scan_blocks(bound_values: Column) -> Column:
        def append_block(acc: Column, offset: Column) -> Column:
            initial = element_at(element_at(acc, -1), -1)
            return array_append(
                acc, scan_block(F.slice(bound_values, offset + 1, _BLOCK_SIZE), initial)
            )

        offsets = sequence(lit(0), size(bound_values), lit(_BLOCK_SIZE))
        return flatten(aggregate(offsets, array(array(lit(0))), append_block))

    return let(values, scan_blocks)
