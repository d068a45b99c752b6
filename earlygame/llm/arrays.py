"""Array expressions whose cost scales near-linearly with array length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for each element inside a higher-order function.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array of longs, sent to the JVM in one call rather than one per element."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        "array<long>"
    )


def count_not_above(boundaries: Sequence[int], value: Column) -> Column:
    """Count the sorted boundaries that are less than or equal to `value`, using binary search."""
    bounds = long_array(boundaries)
    steps = F.array(
        *(F.lit(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1))
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    def scan(initial: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(levels, initial, scan_step)

    return let(values, scan)
