"""Bisection search over monotonic predicates."""

from collections.abc import Callable


def bisect(
    predicate: Callable[[float], bool], low: float, high: float, steps: int = 60
) -> float:
    """Return the point at which `predicate` becomes true, or `high` if it is false below that."""
    for _ in range(steps):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
