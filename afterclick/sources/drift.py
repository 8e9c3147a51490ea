"""Schema drift detection: find files in a Parquet table that are missing expected columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from afterclick.session import with_setting

_VECTORISED_READER = "spark.sql.parquet.enableVectorizedReader"
# Sentinel per data type that marks a column as missing from a file. Each is greater than any real value.
_MISSING_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01Z'",
}


def find_missing_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return a (``file``, ``column``) row for each column missing from a non-empty file.

    ``columns`` maps column names to their types, which must be string, date or timestamp.

    Spark fills a missing column with its default value, so this sets a sentinel as the default and filters on it.
    Valid files are skipped using Parquet statistics, so only their footers are read. Each type is scanned separately
    so that timestamps stored without statistics don't force the other columns to be read too.
    """
    # The non-vectorized reader also substitutes the default for stored nulls.
    if spark.conf.get(_VECTORISED_READER) != "true":
        spark = with_setting(spark, _VECTORISED_READER, "true")

    def find_missing_by_type(dtype: str) -> DataFrame:
        names = [name for name in columns if columns[name] == dtype]
        sentinel = _MISSING_SENTINELS[dtype]
        fields = [
            StructField(
                name, DataType.fromDDL(dtype), metadata={"EXISTS_DEFAULT": sentinel}
            )
            for name in names
        ]
        df = spark.read.schema(StructType(fields)).parquet(path)
        invalid_df = df.filter(" OR ".join(f"`{name}` = {sentinel}" for name in names))
        exprs = ", ".join(
            f"if(`{name}` = {sentinel}, '{name}', NULL)" for name in names
        )
        return invalid_df.selectExpr(
            "_metadata.file_path AS file",
            f"explode(array_compact(array({exprs}))) AS column",
        )

    return reduce(
        lambda acc, df: acc.union(df),
        map(find_missing_by_type, sorted(set(columns.values()))),
    ).distinct()
