"""Dense positions (surrogate keys) in a global sort order, without a single-task window.

`row_number() OVER (ORDER BY k)` has no partition, so Spark moves every row into one task. Here the
rows are range-partitioned on the sort order instead, each partition numbers its own rows, and a
small table of per-partition counts (one row per partition) gives every partition its offset:

1. range-partition and sort within partitions on the full order;
2. tag each row with its partition id and a per-partition sequence number;
3. checkpoint, so recomputation after a lost executor sees the same rows in the same places;
4. count rows per partition, take running sums as offsets, broadcast them (size = partitions);
5. position = offset + sequence within the partition + 1.

Positions run 1..N without gaps. Pass a full tie-breaker in the order so they are fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add column `name` (bigint) numbering rows 1..N in `order`, as the first column."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, seq, first, rows, offset = "_pos_part", "_pos_seq", "_pos_first", "_pos_rows", "_pos_offset"
    tagged = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(seq, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(part)
        .agg(F.count(F.lit(1)).alias(rows), F.min(seq).alias(first))
        .withColumn(offset, F.coalesce(F.sum(rows).over(running), F.lit(0)))
        .select(part, first, offset)
    )
    position = (F.col(offset) + (F.col(seq) - F.col(first)) + 1).cast("bigint").alias(name)
    return tagged.join(F.broadcast(offsets), part).select(position, *df.columns)
