"""Repeatable pseudo-random draws keyed by row content.

A draw depends only on a key and a seed, never on partitioning or row
order, so reruns and retried tasks give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from povista.functions.cleaning import col

_TWO_63 = float(2 ** 63)


def hash64(*parts) -> Column:
    """A 64-bit hash of the given columns or literals."""
    return F.xxhash64(*[col(p) if isinstance(p, (str, Column)) else F.lit(p) for p in parts])


def uniform(*parts) -> Column:
    """A number in [0, 1) drawn from the hash of ``parts``."""
    h = hash64(*parts)
    return (h.cast("double") + _TWO_63) / (2 * _TWO_63)


def draw_index(n, *parts) -> Column:
    """An index in [0, n) drawn uniformly from the hash of ``parts``."""
    return F.least(F.floor(uniform(*parts) * col(n) if isinstance(n, (str, Column)) else uniform(*parts) * n).cast("int"),
                   (col(n) if isinstance(n, (str, Column)) else F.lit(n)).cast("int") - 1)
