"""Global row ordering without moving all rows to a single partition.

Rows are range-partitioned and sorted within each partition. A row's global prefix sum is then its prefix sum
within the partition plus the totals of all preceding partitions. Each task handles one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from hoistway.storage.folders import stage

RANGE_BYTES = 32 << 20

# The low 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_NUMBER_MASK = (1 << 33) - 1


def range_partition_with_index(
    df: DataFrame,
    sort_cols: Sequence[str],
    size_bytes: int,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Range-partition about ``size_bytes`` of rows, adding the partition id ``range`` and per-partition ``index``.

    Spark picks range boundaries by sampling, so the result is staged in the shared folder to keep them stable.
    """
    num_partitions = max(
        size_bytes // range_bytes + 1,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sorted_df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    index = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    return stage(sorted_df.withColumns({"range": spark_partition_id(), "index": index}))


def exclusive_prefix_sum(value_col: str, sort_col: str, *partition_cols: str) -> Column:
    """Return the running sum of ``value_col`` within each window partition, excluding the current row."""
    return F.sum(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(sort_col)
    ) - col(value_col)
