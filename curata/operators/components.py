"""Connected components of a graph of ids.

Links are rewritten until every id points straight at the smallest id of its
component.  Each round attaches the larger neighbours of every id to its
smallest neighbour, then the smaller ones: paths at least halve in length, so
the number of rounds grows with the logarithm of the longest chain, and there
is no limit on it.  An id with very many links only meets a minimum (combined
before the shuffle) and a join that adaptive execution can split.  Every
round is checkpointed to the session's checkpoint folder, which cuts the
lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import ensure_checkpoint_dir


def _is_flat(edges: DataFrame) -> bool:
    """Whether every id has one parent and no parent has a parent."""
    forked = edges.groupBy("u").agg(F.count("*").alias("n")).filter("n > 1").select("u")
    deep = edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").select("u")
    return forked.union(deep).isEmpty()


def component_roots(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``.  Returns (id, component) for every
    linked id that isn't itself the smallest of its component."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while not _is_flat(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.filter(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v"))
        edges = down.union(low).distinct().checkpoint()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def connected_components(members: DataFrame) -> DataFrame:
    """``members`` has columns ``id`` and ``key``; ids that share a key are
    linked (``key`` may be null for an id with no links).  Returns (id,
    component) where component is the smallest id of the id's component."""
    keyed = members.filter(F.col("key").isNotNull()).select("id", "key").distinct()
    stars = keyed.join(keyed.groupBy("key").agg(F.min("id").alias("first")), "key")
    roots = component_roots(stars.select(F.col("id").alias("a"), F.col("first").alias("b")))
    return members.select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
