"""Distinct-count estimates with mergeable HyperLogLog sketches (Apache DataSketches).

Small groups are counted exactly (the sketch keeps every hash until it grows), large ones with a
relative standard error of about 1.04 / sqrt(2 ** lg_k): 0.8 % at the default ``lg_k`` of 14.
Sketches are plain aggregate buffers, so they combine map-side and live in streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def distinct_estimate(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: the estimated number of distinct non-null values, as a double.

    Values are prefixed before hashing because the sketch ignores empty strings, and an empty text
    is a value of its own; null stays null and is not counted.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), col), lg_k)).cast("double")


def device_sketch(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: a mergeable sketch of the distinct non-null values, to store and union later."""
    return F.hll_sketch_agg(F.concat(F.lit("#"), col), lg_k)


def union_estimate(sketch: Column) -> Column:
    """Aggregate: the estimated distinct count of the union of stored sketches, as a double."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")
