"""Global row numbers and running sums without a single-partition window.

Rows are range-partitioned on the full sort key, so even a heavily skewed value is split by its
tie-breaker. Each partition is numbered independently and then offset by the totals of the preceding
partitions. Only those totals, one row per partition, are collected to the driver.
"""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillmark.functions.exact import integer_divide
from tillmark.runtime import materialize


class Ranking(NamedTuple):
    """Ranked ``rows``, with the row count (``size``) and the final running sum (``total``)."""

    rows: DataFrame
    size: int
    total: Decimal | int


def _lookup_by_range(values: Iterable[Decimal | int]) -> Column:
    """Index ``values`` by each row's range partition ID, using exact numeric literals."""
    literals = ", ".join(format(Decimal(value), "f") for value in values)
    return expr(f"array({literals})[_range]")


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    position_col: str = "position",
    running: str | None = None,
) -> Ranking:
    """Assign 1-based row numbers sorted by ``order_by``, which must have no ties.

    If ``running`` names a column, ``running_<name>`` holds its sum up to and including each row.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable for all downstream steps.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned_df.groupBy("_range").agg(
        F.min("_row"), count("*"), coalesce(F.sum(running or lit(0)), lit(0))
    )
    stats_by_id = {
        partition_id: stats for partition_id, *stats in partition_stats.collect()
    }
    first_row_ids, row_counts, sums = zip(
        *[
            stats_by_id.get(partition_id, (0, 0, 0))
            for partition_id in range(max(stats_by_id, default=0) + 1)
        ]
    )
    offsets = [
        rows_before + 1 - first_id
        for rows_before, first_id in zip(
            accumulate(row_counts, initial=0), first_row_ids
        )
    ]
    ranked_df = partitioned_df.withColumn(
        position_col, col("_row") + _lookup_by_range(offsets)
    )
    if running:
        cumulative_window = Window.partitionBy("_range").orderBy("_row")
        sum_offset = _lookup_by_range(accumulate(sums, initial=0))
        if len(row_counts) > 1:
            # Hash partitioning on the range ID would put several ranges in one task and leave others idle.
            ranked_df = ranked_df.repartitionById(len(row_counts), "_range")
        ranked_df = ranked_df.withColumn(
            f"running_{running}", sum_offset + F.sum(running).over(cumulative_window)
        )
    return Ranking(ranked_df.drop("_range", "_row"), sum(row_counts), sum(sums))


def ntile_from_position(position: Column, num_rows: int, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a row number. The first ``num_rows % num_tiles`` tiles get one extra row."""
    base_size, remainder = divmod(num_rows, num_tiles)
    row_index = position - 1
    tile = when(
        row_index < remainder * (base_size + 1),
        integer_divide(row_index, base_size + 1),
    ).otherwise(integer_divide(row_index - remainder, max(base_size, 1)))
    return (tile + 1).cast("int")
