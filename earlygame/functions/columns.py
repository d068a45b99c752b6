"""General-purpose column helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(terms: Iterable[Column]) -> Column:
    """Sum across columns; null if any term is null."""
    return reduce(operator.add, terms)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(col_name), F.col(col_name))


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column | str]) -> Column:
    """Explode the structs into one row each, which unpivots without a shuffle."""
    return F.inline(F.array(*structs))


def pairwise_products(col_names: Sequence[str]) -> dict[str, Column]:
    """Return the product of each pair of columns, keyed by `<first>-x-<second>` in input order."""
    return {f"{a}-x-{b}": F.col(a) * F.col(b) for a, b in combinations(col_names, 2)}
