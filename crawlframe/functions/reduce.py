"""Per-item reductions over field candidates.

Extraction yields, per item, the candidates of each field in document order.
The reductions below pick from them.  Each comes in two shapes: an array form
applied to the candidate arrays produced by element selection (no shuffle),
and a long form over an ``(keys..., pos, value)`` table, grouped by the keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_valid(candidates: Column, valid: Callable[[Column], Column]) -> Column:
    """First candidate for which ``valid`` holds; NULL when none does."""
    return F.get(F.filter(candidates, valid), 0)


def last_valid(candidates: Column, valid: Callable[[Column], Column]) -> Column:
    """Last candidate for which ``valid`` holds; NULL when none does."""
    return F.try_element_at(F.filter(candidates, valid), F.lit(-1))


def ordered_values(candidates: Column, part: str = "text") -> Column:
    """All candidate values in document order, repeats kept."""
    return F.transform(candidates, lambda x: x[part])


def any_present(candidates: Column) -> Column:
    """True when at least one candidate element exists."""
    return F.coalesce(F.size(candidates) > 0, F.lit(False))


def pick_valid(
    df: DataFrame, keys: list[str], pos: str, value: str, valid: Column, which: str = "first"
) -> DataFrame:
    """Long form: per key, the value at the least (or greatest) valid position."""
    ordering = F.when(valid & F.col(value).isNotNull(), F.col(pos))
    if which == "first":
        chosen = F.min_by(F.col(value), ordering)
    elif which == "last":
        chosen = F.max_by(F.col(value), ordering)
    else:
        raise ValueError("which must be 'first' or 'last'")
    return df.groupBy(*keys).agg(chosen.alias(value))


def collect_ordered(df: DataFrame, keys: list[str], pos: str, value: str) -> DataFrame:
    """Long form: per key, every value ordered by position, repeats kept."""
    return df.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))),
            lambda s: s["v"],
        ).alias(value)
    )


def flag_any(df: DataFrame, keys: list[str], flag: Column, name: str = "flag") -> DataFrame:
    """Long form: per key, whether any row satisfies ``flag``."""
    return df.groupBy(*keys).agg(F.coalesce(F.bool_or(flag), F.lit(False)).alias(name))
