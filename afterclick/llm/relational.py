"""DataFrame and Column helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from afterclick.llm.runtime import Scratch
from afterclick.session import shuffle_partitions


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: long, text_hash: long>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), lambda bound: func(bound))[0]


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. ``spans`` are sorted, disjoint structs of ``start`` and ``end`` code points."""

    def apply_replacements(chars: Column) -> Column:
        def gap_before_span(index: Column, end: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            return array_join(
                F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
            )

        segments = transform(
            spans,
            lambda span, index: concat(
                gap_before_span(index, span["start"]), replacement(span)
            ),
        )
        return concat(
            array_join(segments, ""), gap_before_span(size(spans), size(chars))
        )

    return when(
        size(spans) > 0, bind_once(split(text, ""), apply_replacements)
    ).otherwise(text)


def join_with_salt(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, with ``lookup``, which has few rows per key.

    Rows are salted by hashing ``salt_by``, with one salt per shuffle partition. Each lookup row is replicated only to
    the salts present for its key, so rare keys are not replicated. ``df`` is read twice. ``how`` must be ``inner`` or
    a left join.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = salted_df.select(key, salt_col).distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def with_prefix_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    order_by: Sequence[Column | str],
    scratch: Scratch,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums``, ordered by ``order_by`` and grouped by the columns ``per``.

    No task has to process a whole group: rows are range-partitioned, and only the range totals (one per shuffle
    partition) are combined.
    """
    partitioned = df.repartitionByRange(*per, *order_by).withColumn(
        "_range", struct(*per, spark_partition_id().alias("id"))
    )
    ranges = scratch.store(partitioned)
    preceding_rows = (Window.unboundedPreceding, -1)
    across_ranges = (
        Window.partitionBy(*(f"_range.{name}" for name in per))
        .orderBy("_range.id")
        .rowsBetween(*preceding_rows)
    )
    within_range = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*preceding_rows)
    )
    totals = ranges.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = totals.select(
        "_range",
        struct(*(F.sum(name).over(across_ranges).alias(name) for name in sums)).alias(
            "_base"
        ),
    )
    local_sums = ranges.withColumns(
        {name: F.sum(value).over(within_range) for name, value in sums.items()}
    )
    global_sums = {
        name: zeroifnull(name) + zeroifnull(f"_base.{name}") for name in sums
    }
    return (
        local_sums.join(offsets, "_range")
        .withColumns(global_sums)
        .drop("_range", "_base")
    )


def filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter on ``text`` with ``filter_fn``, preserving the input columns even if it adds ones with the same names."""
    temp_names = [
        name if name == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
