"""Global ranks and fixed-size batches without funnelling rows through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` sorts everything in a
single task. Instead the rows are range-partitioned on the sort key, each
partition is sorted locally, and a row's global position is the number of
rows in earlier partitions plus its position inside its own. Only the
per-partition row counts (one row per partition) are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

# Row position inside a partition is in the low 33 bits of
# monotonically_increasing_id; the partition id is in the bits above.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank_no") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties broken arbitrarily).

    The range-partitioned, locally sorted rows are checkpointed to the
    session's checkpoint folder, so the partition a row sits in is fixed
    for both the counting pass and the numbering pass.
    """
    spark = df.sparkSession
    work_dir(spark)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    # one row per partition: a cumulative sum over a table of that size is cheap
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_pid", "_mono", "_offset")
    )


def batches(
    df: DataFrame, value: str, order: list[Column], batch_size: int, n_name: str, list_name: str
) -> DataFrame:
    """Cut rows, in ``order``, into consecutive batches of ``batch_size``.

    One row per batch: ``batch_no`` from 0, the number of values and the
    values joined by single spaces in order. Each batch holds at most
    ``batch_size`` values, so collecting one is bounded.
    """
    ranked = global_rank(df, order, "_rank")
    grouped = ranked.groupBy(((F.col("_rank") - 1) / F.lit(batch_size)).cast("int").alias("batch_no"))
    return grouped.agg(
        F.count("*").cast("int").alias(n_name),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col(value).cast("string").alias("v")))),
                lambda s: s["v"],
            ),
            " ",
        ).alias(list_name),
    )


def places_in_groups(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Add ``place``, each row's position from 1 by ``value`` in its group, and ``n``, the group's rows.

    No task needs to hold a group, however large it is.
    """
    ranked = global_rank(df, [F.col(c) for c in (*groups, value)], "_rank")
    sizes = ranked.groupBy(*groups).agg(F.min("_rank").alias("_first"), F.count("*").alias("n"))
    return ranked.join(sizes, groups).withColumn("place", F.col("_rank") - F.col("_first") + 1).drop("_rank", "_first")


def medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, median): the exact median of ``value`` per group, the mean of the middle two if ``n`` is even."""
    middle = F.col("place").isin(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    placed = places_in_groups(df.select(group, value), [group], value).where(middle)
    return placed.groupBy(group).agg(F.first("n").alias("n"), F.avg(value).alias("median"))
