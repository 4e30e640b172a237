"""Order-dependent operators that stay parallel inside one huge group.

A plain ``Window.partitionBy(group).orderBy(pos)`` sends a whole group to one
task.  When a group can be arbitrarily large (one log file holding a third of
all lines, one patient holding a third of all visits), these operators cut
it into buckets of consecutive positions (``bucket`` is a numeric expression
that never decreases along the order, such as a line number or a day
number), work inside each bucket with an ordinary window, and stitch bucket
edges together through a per-bucket summary table that is tiny next to the
data (one row per non-empty bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _prepare(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(BUCKET, bucket)


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def with_neighbor(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    following: bool = False,
) -> DataFrame:
    """Add ``<prefix><col>``: the values of the row before (or, with
    ``following``, after) this one within its group, in ``order`` (which must
    order rows completely); null at the group's edge."""
    group = list(group)
    b = _prepare(df, bucket)
    inner = Window.partitionBy(*group, BUCKET).orderBy(*_order_cols(order))
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    step = F.lead if following else F.lag
    # A literal's neighbour is null only at the bucket's edge.
    b = b.withColumn("_nb", step(packed).over(inner)).withColumn("_edge", step(F.lit(1)).over(inner).isNull())
    key = F.struct(*_order_cols(order))
    pick = F.min_by if following else F.max_by
    edge = b.groupBy(*group, BUCKET).agg(pick(packed, key).alias("_end"))
    across = Window.partitionBy(*group).orderBy(BUCKET)
    carry = edge.select(*group, BUCKET, step("_end").over(across).alias("_carry"))
    joined = b.join(carry, [*group, BUCKET], "left")
    value = F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col("_nb"))
    return joined.select(*df.columns, *[value[c].alias(f"{prefix}{c}") for c in cols])


def with_previous(df: DataFrame, group: Sequence[str], order: str, cols: Sequence[str], width: int = 1 << 16, prefix: str = "prev_") -> DataFrame:
    """Previous row's ``cols`` by a unique numeric position ``order``."""
    return with_neighbor(df, group, [order], cols, F.floor(F.col(order) / F.lit(width)), prefix)


def with_running_many(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    specs: Sequence[tuple[str, str, str]],
    bucket: Column,
) -> DataFrame:
    """Add running aggregates in one pass: each spec is ``(value, out, how)``
    with ``how`` one of ``sum``, ``max`` or ``last`` (the last non-null value
    so far), over the group's rows up to and including this one in ``order``."""
    group = list(group)
    b = _prepare(df, bucket)
    key = F.struct(*_order_cols(order))
    inner = Window.partitionBy(*group, BUCKET).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    local, totals, carries = [], [], []
    for i, (value, _, how) in enumerate(specs):
        v = F.col(value)
        if how == "sum":
            local.append(F.sum(v).over(inner).alias(f"_l{i}"))
            totals.append(F.sum(v).alias(f"_t{i}"))
            carries.append(F.sum(f"_t{i}").over(before).alias(f"_c{i}"))
        elif how == "max":
            local.append(F.max(v).over(inner).alias(f"_l{i}"))
            totals.append(F.max(v).alias(f"_t{i}"))
            carries.append(F.max(f"_t{i}").over(before).alias(f"_c{i}"))
        elif how == "last":
            local.append(F.last(v, ignorenulls=True).over(inner).alias(f"_l{i}"))
            totals.append(F.max_by(v, F.when(v.isNotNull(), key)).alias(f"_t{i}"))
            carries.append(F.last(f"_t{i}", ignorenulls=True).over(before).alias(f"_c{i}"))
        else:
            raise ValueError(f"unknown running aggregate {how!r}")
    b = b.select("*", *local)
    summary = b.groupBy(*group, BUCKET).agg(*totals)
    offsets = summary.select(*group, BUCKET, *carries)
    joined = b.join(offsets, [*group, BUCKET], "left")
    results = []
    for i, (_, out, how) in enumerate(specs):
        lo, ca = F.col(f"_l{i}"), F.col(f"_c{i}")
        if how == "sum":
            results.append((F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0))).alias(out))
        elif how == "max":
            results.append(F.greatest(lo, ca).alias(out))
        else:
            results.append(F.coalesce(lo, ca).alias(out))
    return joined.select(*df.columns, *results)


def with_running(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column,
    how: str = "sum",
) -> DataFrame:
    """Add ``out``: the running ``sum``, ``max`` or ``last`` of ``value`` over
    the group's rows up to and including this one, in ``order``."""
    return with_running_many(df, group, order, [(value, out, how)], bucket)


def with_running_sum(df: DataFrame, group: Sequence[str], order: str, value: str, out: str, width: int = 1 << 16) -> DataFrame:
    """Running sum of ``value`` by a unique numeric position ``order``."""
    return with_running(df, group, [order], value, out, F.floor(F.col(order) / F.lit(width)), "sum")
