"""Helpers for building column expressions over arrays."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a large numeric array that enters the query plan as one literal and is parsed once."""
    return split(lit(",".join(map(repr, numbers))), ",").cast(f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan (running totals by default) in O(log n) steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(get(acc, index - stride), value)
            ),
        )

    def scan(bound_values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(bound_values) + 1).cast("int"))
        return aggregate(exponents, bound_values, scan_step)

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)
