"""Distributed 1-based positions in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.  Instead the
rows are range-partitioned and sorted by the order, and the sorted partitions are
checkpointed so the partition boundaries stay fixed.  Each partition's row count (one
number per partition) gives its starting offset, and a row's position is that offset
plus its place inside the partition, read from ``monotonically_increasing_id``, which
counts rows within a partition in order.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import checkpoint_root

_PARTITION = "__partition"
_ROW = "__row"


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn(_PARTITION, F.spark_partition_id()).withColumn(_ROW, F.monotonically_increasing_id())
    counts = {row[0]: row[1] for row in tagged.groupBy(_PARTITION).count().collect()}
    partitions = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in partitions)][:-1]
    offsets = spark.createDataFrame(
        list(zip(partitions, starts)),
        T.StructType([T.StructField(_PARTITION, T.IntegerType()), T.StructField("__offset", T.LongType())]),
    )
    inside = F.col(_ROW) - F.shiftleft(F.col(_PARTITION).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PARTITION)
        .withColumn(name, (F.col("__offset") + inside + F.lit(1)).cast("long"))
        .drop(_PARTITION, _ROW, "__offset")
    )
