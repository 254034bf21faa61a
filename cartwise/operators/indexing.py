"""Gap-free row numbers over a global order, without a single-task window.

An unpartitioned ``row_number()`` window pulls every row into one task. Here
the rows are range-partitioned on the order, numbered inside each partition,
and shifted by the sizes of the partitions before them. Only one row per
partition (the offsets table) is broadcast, so the work spreads over the
cluster and a hot key in the order is split across range partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_dense_index(df: DataFrame, order: list[Column], name: str, start: int = 0,
                     num_partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows start, start+1, ... in ``order``.

    ``order`` must be a total order (break ties with a key), otherwise equal
    rows may swap numbers between runs.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    ranged = ranged.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_local"),
    )
    # Freeze the partition numbers and positions on shared storage, so every
    # later use (and every retried task) sees the same numbering.
    frozen = ranged.checkpoint(eager=True)
    sizes = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: bounded by the partition count.
    return (frozen.join(F.broadcast(offsets), "_part")
            .select(*[F.col(c) for c in df.columns],
                    (F.col("_offset") + F.col("_local") + F.lit(start)).alias(name)))
