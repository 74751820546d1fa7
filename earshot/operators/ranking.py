"""Top-k ranking and global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from earshot.runtime import materialize


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or ``per`` group, with a 1-based rank in ``rank_no``.

    In both cases each task limits its rows to ``k`` per group before the shuffle.
    """
    candidates = df if per else df.orderBy(*order_by).limit(k)
    ranked = candidates.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number in the given order.

    Rows are numbered within sorted range partitions and then offset by the row counts of the preceding partitions.
    Only those counts, one per partition, are processed in a single task.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    numbered = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = numbered.groupBy("_range").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - col("_last")).alias("_shift"),
    )
    return numbered.join(offsets, "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
