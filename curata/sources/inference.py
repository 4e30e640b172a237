"""Types for columns that no schema declares, inferred from all their values.

One aggregate counts, for every column and candidate type at once, how many values read
as that type.  The result depends on the values alone, not on their order or on how they
are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.dates import parse_timestamp
from curata.functions.text import null_tokens, parse_decimal, strip_ws


def _whole(value: Column) -> Column:
    return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("bigint"))


def _boolean(value: Column) -> Column:
    return F.when(F.lower(value).isin("true", "false"), F.lower(value) == "true")


#: Count column, type and reader of each candidate; a tie goes to the first.
CANDIDATES = (
    ("whole_numbers", "BIGINT", _whole),
    ("decimals", "DOUBLE", parse_decimal),
    ("times", "TIMESTAMP_NTZ", parse_timestamp),
    ("booleans", "BOOLEAN", _boolean),
)
READERS = {data_type: read for _, data_type, read in CANDIDATES} | {"STRING": lambda value: value}


def infer_types(records: DataFrame, max_unread: float = 0.1) -> DataFrame:
    """``records`` has ``entity`` and ``fields``, a map from column name to text.

    Returns entity, column_name, data_type, filled and the count of values that read as
    each candidate.  A column is text if the best candidate leaves more than the share
    ``max_unread`` of its values unread, or if it has none."""
    cells = records.select("entity", F.explode("fields").alias("column_name", "text")).filter("column_name != ''")
    value = strip_ws("value")
    cells = cells.select("entity", "column_name", null_tokens("text").alias("value")).withColumn("value", value)
    counted = cells.groupBy("entity", "column_name").agg(
        F.count("value").alias("filled"), *[F.count(read(F.col("value"))).alias(name) for name, _, read in CANDIDATES]
    )
    best = F.greatest(*[name for name, _, _ in CANDIDATES])
    chosen = F.when((F.col("filled") == 0) | (F.col("filled") - best > max_unread * F.col("filled")), "STRING")
    for name, data_type, _ in CANDIDATES:
        chosen = chosen.when(F.col(name) == best, data_type)
    return counted.select("entity", "column_name", chosen.alias("data_type"), "filled", *[name for name, _, _ in CANDIDATES])


def typed_fields(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Records with ``fields`` as a struct of typed columns; what doesn't read as its
    column's type becomes null.  Text stays as delivered but for missing-value tokens."""

    def read(name: str, data_type: str) -> Column:
        text = null_tokens(F.col("fields")[name])
        return READERS[data_type](text if data_type == "STRING" else strip_ws(text)).alias(name)

    return records.select("workbook", "row_idx", F.struct(*[read(n, t) for n, t in types.items()]).alias("fields"), "corrupt")
