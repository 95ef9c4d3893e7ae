"""Building blocks for expressions that work through an array within one row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it."""
    return transform(array(value), body)[0]


def running_totals(numbers: Column) -> Column:
    """For each element of an integer array, the sum up to and including it. Doubling the reach takes n log n steps."""

    def widen(sums: Column, step: Column) -> Column:
        reach = F.pow(lit(2), step).cast("int")
        return transform(
            sums, lambda total, at: total + coalesce(get(sums, at - reach), lit(0))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(steps, values, widen)

    return let(numbers, scan)
