"""Joins of facts to dimension tables, and joins whose keys may be null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_join(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join facts to a dimension; Spark broadcasts the dimension if its bytes allow it and else shuffles by key."""
    return facts.join(dim, on, how)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys``, a null key matching a null key; the result has the keys of ``left``."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys))
    return left.join(renamed, same, how).drop(*[f"_r_{k}" for k in keys])
