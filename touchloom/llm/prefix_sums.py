"""Compute global ranks and running totals without moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str | None = None
) -> DataFrame:
    """Add ``rows_before``, the number of preceding rows when sorted by ``order_by``. Ties get consecutive values.

    If ``amount_col`` is given, also add ``amount_before``, its sum over the preceding rows, and ``total_amount``.

    The rows are range-partitioned, sorted and materialized, so that range bounds cannot change on a task retry.
    Per-partition totals then give each partition its starting offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    amount = F.col(amount_col) if amount_col else F.lit(0)
    partition_totals = indexed_df.groupBy("_range").agg(
        F.min("_place").alias("_first_place"),
        F.count("*").alias("rows"),
        F.sum(amount).alias("amount"),
    )
    totals_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    partition_offsets = partition_totals.select(
        "_range",
        (
            F.sum("rows").over(totals_window) - F.col("rows") - F.col("_first_place")
        ).alias("_row_shift"),
        (F.sum("amount").over(totals_window) - F.col("amount")).alias("_amount_shift"),
        F.sum("amount").over(Window.partitionBy()).alias("_total"),
    )
    new_columns = {"rows_before": F.col("_place") + F.col("_row_shift")}
    if amount_col:
        row_window = (
            Window.partitionBy("_range")
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_columns["amount_before"] = (
            F.col("_amount_shift") + F.sum(amount).over(row_window) - amount
        )
        new_columns["total_amount"] = F.col("_total")
    joined_df = indexed_df.join(F.broadcast(materialize(partition_offsets)), "_range")
    return joined_df.select(
        *df.columns, *(column.alias(name) for name, column in new_columns.items())
    )
