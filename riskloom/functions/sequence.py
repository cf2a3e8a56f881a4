"""Gap-free global numbering and equal-size tiles without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-sorted across the cluster, each task numbers its own
sorted slice, and a table with one row per partition (its size is bounded by
the partition count) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (ties keep an arbitrary but single numbering).

    Rows that tie on ``order`` are interchangeable, so the input position is
    added as a last sort key: even a value shared by a large share of the rows
    is spread over several sorted ranges instead of landing in one task.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.withColumn("_seq_tie", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_seq_tie"))
        .select("*", F.spark_partition_id().alias("_seq_pid"),
                F.monotonically_increasing_id().alias("_seq_mid"))
        # The numbering must see one fixed sort; a reliable checkpoint pins it.
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_seq_pid").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_pid", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off")
    )
    position = F.col("_seq_mid") - F.shiftleft(F.col("_seq_pid").cast("long"), 33)
    return tagged.drop("_seq_tie").join(F.broadcast(offsets), "_seq_pid").select(
        *[F.col(c) for c in df.columns],
        (F.col("_seq_off") + position + F.lit(1)).cast("long").alias(name),
    )


def tile_of(position, total, tiles: int) -> Column:
    """NTILE for a 1-based position among ``total`` rows: sizes differ by one, larger tiles first."""
    pos = position if isinstance(position, Column) else F.col(position)
    n = total if isinstance(total, Column) else F.col(total)
    q = F.floor(n / tiles).cast("long")
    m = (n % tiles).cast("long")
    big = m * (q + 1)
    return (
        F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
        .otherwise(m + F.floor((pos - 1 - big) / q) + 1)
        .cast("long")
    )


def running_total(df: DataFrame, order_col, value_col: str, name: str, kind: str = "long") -> DataFrame:
    """Add ``name`` = running sum (of type ``kind``) of ``value_col`` in the order of ``order_col`` (a name or list; unique keys).

    Rows are range-partitioned on the order; each partition sums its own slice
    and a per-partition table (bounded by the partition count) supplies the
    totals of the slices before it, so no task ever holds more than its range.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    shared_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .select("*", F.spark_partition_id().alias("_rt_pid"))
        .checkpoint(eager=True)
    )
    totals = tagged.groupBy("_rt_pid").agg(F.sum(value_col).alias("_rt_sum"))
    before = Window.orderBy("_rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rt_pid", F.coalesce(F.sum("_rt_sum").over(before), F.lit(0)).alias("_rt_off"))
    within = Window.partitionBy("_rt_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.join(F.broadcast(offsets), "_rt_pid")
        .withColumn(name, (F.col("_rt_off") + F.sum(value_col).over(within)).cast(kind))
        .drop("_rt_pid", "_rt_off")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> tuple[DataFrame, int]:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows (counted up to that bound).

    Returns the frame and the counted rows (``max_rows + 1`` means "more"); above the
    bound the frame is returned unmarked so Spark shuffles instead.
    """
    n = df.limit(max_rows + 1).count()
    return (F.broadcast(df) if n <= max_rows else df), n
