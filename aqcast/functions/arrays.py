"""Expressions over the short arrays that hold one request's hourly series."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    element_at,
    explode,
    from_json,
    get,
    lit,
    sequence,
    transform,
    try_divide,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    An intermediate column is not enough: Spark inlines a column that is referenced only once,
    even if that reference is evaluated for every element of an array.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def zip_arrays(**arrays: Column) -> Column:
    """Zip parallel arrays into one array of structs with the given field names."""
    return arrays_zip(*[array.alias(name) for name, array in arrays.items()])


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal as a single expression, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def elements_at(values: Column, indices: Column) -> Column:
    """Return the element at each zero-based index, or null where the index is out of range."""
    return let(
        values, lambda array: transform(indices, lambda index: get(array, index))
    )


def drop_consecutive_duplicates(structs: Column, field: str) -> Column:
    """Drop each element whose ``field`` equals that of the previous element."""

    def deduplicate(array: Column) -> Column:
        return F.filter(
            array, lambda item, i: ~item[field].eqNullSafe(get(array, i - 1)[field])
        )

    return let(structs, deduplicate)


def fold_array_in_chunks(
    items: Column,
    initial: Column,
    step: Callable[[Column, Column], Column],
    chunk_size: int,
) -> Column:
    """Fold items into an array accumulator that starts as ``[initial]``.

    ``step(acc, item)`` may only read the last element and append. Appending copies the array,
    so each chunk is folded into its own short array, which is then concatenated to the result.
    """

    def fold(array: Column) -> Column:
        def fold_chunk(acc: Column, start: Column) -> Column:
            chunk_result = aggregate(
                F.slice(array, start, chunk_size), F.slice(acc, -1, 1), step
            )
            return concat(acc, F.slice(chunk_result, 2, chunk_size))

        chunk_starts = sequence(lit(1), array_size(array) + 1, lit(chunk_size))
        return aggregate(chunk_starts, F.array(initial), fold_chunk)

    return let(items, fold)


def array_scan(
    items: Column, seed: Column, update: Callable[[Column, Column], Column]
) -> Column:
    """Return ``seed`` followed by each successive result of ``update(previous, item)``."""

    def append_next(acc: Column, item: Column) -> Column:
        return array_append(acc, update(element_at(acc, -1), item))

    return fold_array_in_chunks(items, seed.cast("double"), append_next, chunk_size=14)


def array_sum(values: Column) -> Column:
    """Sum the non-null elements from left to right. Return null if there are none."""

    def add(total: Column, value: Column) -> Column:
        return coalesce(coalesce(total, lit(0.0)) + value, total)

    return aggregate(values, lit(None).cast("double"), add)


def array_mean(values: Column) -> Column:
    """Return the mean of an array that contains no nulls, or null if it is empty."""
    return let(values, lambda array: try_divide(array_sum(array), array_size(array)))


def pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator expression to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    repeat an expensive parse for every field that the filter references.
    """
    return explode(F.array(value))
