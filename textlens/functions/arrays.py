"""General helpers for array columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a nested constant that Spark folds into one literal; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element, choosing the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def find_equal_runs(items: Column) -> Column:
    """Return the zero-based `start` and the `length` of each run of consecutive equal elements.

    Pass a column reference or a value bound by `evaluate_once` to avoid repeated evaluation.
    """
    boundaries = transform(
        items, lambda item, i: when(~item.eqNullSafe(get(items, i - 1)), i)
    )

    def build_runs(starts: Column) -> Column:
        def build_run(start: Column, run_index: Column) -> Column:
            length = coalesce(get(starts, run_index + 1), size(items)) - start
            return struct(start.alias("start"), length.alias("length"))

        return transform(starts, build_run)

    return evaluate_once(array_compact(boundaries), build_runs)
