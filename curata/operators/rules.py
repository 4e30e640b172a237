"""Data-quality rules as tags on a single logical plan.

The design is *tag once, split later*: each check writes the name of the first
rule a row fails into ``quarantine_rule`` (and its ``severity``), and only rows
no earlier ``ERROR`` check failed are examined by later checks.  Kept rows,
quarantine rows and failure counts are then plain filters and aggregates of
the same tagged table, so nothing is ever removed by row identity.

A null predicate result counts as a pass everywhere (SQL three-valued logic
would otherwise drop such rows from both sides of a split).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE = "quarantine_rule"
SEVERITY = "severity"
ERROR = "ERROR"
WARN = "WARN"

NULL_VIOLATION = "NULL_VIOLATION"
DUPLICATE_RECORD = "DUPLICATE_RECORD"


def any_null(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null (or NaN for floating-point columns)."""
    types = {f.name: f.dataType for f in df.schema}
    parts = []
    for c in cols:
        test = F.col(c).isNull()
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            test = test | F.isnan(c)
        parts.append(test)
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def untagged(df: DataFrame) -> DataFrame:
    """Start a tagged table: every row passes until a check says otherwise."""
    return df.withColumns({RULE: F.lit(None).cast("string"), SEVERITY: F.lit(None).cast("string")})


def alive() -> Column:
    """Rows no earlier check has failed."""
    return F.col(RULE).isNull()


def tag_when(df: DataFrame, predicate: Column, rule: str, severity: str = ERROR) -> DataFrame:
    """Tag still-passing rows where ``predicate`` is true (null counts as false)."""
    hit = alive() & F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {
            RULE: F.when(hit, F.lit(rule)).otherwise(F.col(RULE)),
            SEVERITY: F.when(hit, F.lit(severity)).otherwise(F.col(SEVERITY)),
        }
    )


def tag_not_null(df: DataFrame, cols: Sequence[str], rule: str = NULL_VIOLATION) -> DataFrame:
    return tag_when(df, any_null(df, cols), rule)


def duplicate_keys(df: DataFrame, keys: Sequence[str], copies: str = "_copies") -> DataFrame:
    """Keys occurring more than once among ``df``'s rows, with their count.

    This is a hash aggregate with a map-side partial count, so a hot key is
    reduced to one row per task before the shuffle and cannot overload a
    single reducer.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies)).filter(F.col(copies) > 1)


def _join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Null-safe equality: two null keys are the same key, as in a pandas
    # duplicate test.  Renaming avoids ambiguous column references.
    renamed = keys_df.select(*[F.col(k).alias(f"_dk_{i}") for i, k in enumerate(keys)], *[c for c in keys_df.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"_dk_{i}"]) for i, k in enumerate(keys)]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_dk_{i}" for i in range(len(keys))])


def with_copies(df: DataFrame, keys: Sequence[str], among: Column | None = None, copies: str = "copies") -> DataFrame:
    """Add ``copies``: how many rows (of those matching ``among``) share the
    row's key, or null when the key is not repeated."""
    base = df if among is None else df.filter(among)
    return _join_keys(df, duplicate_keys(base, keys, copies), keys)


def tag_duplicates(df: DataFrame, keys: Sequence[str], rule: str = DUPLICATE_RECORD, keep_copies: str | None = None) -> DataFrame:
    """Fail every copy of a key repeated among still-passing rows.

    No copy survives, identical ones included.  Rows that already failed are
    neither counted nor re-tagged, so a row whose twin failed an earlier check
    is kept.
    """
    copies = keep_copies or "_copies"
    joined = with_copies(df, keys, among=alive(), copies=copies)
    out = tag_when(joined, F.col(copies).isNotNull(), rule)
    return out if keep_copies else out.drop(copies)


def quarantine_split(df: DataFrame, predicate: Column, rule: str, severity: str = ERROR) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, rejected); rejected rows carry rule and severity.

    A null predicate counts as a pass, so every input row lands on exactly one
    side.
    """
    bad = F.coalesce(predicate, F.lit(False))
    kept = df.filter(~bad)
    rejected = df.filter(bad).withColumns({RULE: F.lit(rule), SEVERITY: F.lit(severity)})
    return kept, rejected


def tag_predicate(df: DataFrame, predicate: Column, rule: str, severity: str = ERROR) -> DataFrame:
    """One row per input row with ``rejected`` and the rule of a failed row."""
    bad = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {
            "rejected": bad,
            RULE: F.when(bad, F.lit(rule)),
            SEVERITY: F.when(bad, F.lit(severity)),
        }
    )


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of frames by column name; columns a frame lacks become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
