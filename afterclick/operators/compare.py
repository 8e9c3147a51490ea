"""Compare DataFrames as multisets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_rows_by_side(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Return one row per distinct ``keys`` value, with its row count in each named DataFrame.

    A union followed by an aggregation needs only one shuffle of partial counts, avoids key skew, and is null-safe.
    """
    tagged_dfs = (
        df.select(*keys, lit(name).alias("side")) for name, df in sides.items()
    )
    counts = (count_if(col("side") == name).alias(name) for name in sides)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*counts)
