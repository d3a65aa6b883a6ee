"""Streaming jobs that maintain revenue aggregates, updating past periods for late-arriving lines.

Each batch adds only its new lines to the persisted totals. Distinct counts stay exact because
previously counted invoices or customers are tracked in a table, and only new keys increment a count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from tillmark.functions.times import (
    truncate_to_day,
    format_year_month,
    truncate_to_month,
)
from tillmark.operators.rfm import NEW_SEGMENT
from tillmark.operators.timeseries import daily_series
from tillmark.plans.deliveries import HISTORY, Ledger
from tillmark.schemas import REVENUE_TOTAL_TYPE, build_schema
from tillmark.sources.incremental import (
    DeduplicatedTable,
    SnapshotTable,
    cluster_by_day,
)
from tillmark.streaming.job import StreamingJob

_INVOICE_DAYS_SCHEMA = build_schema(sales_date=DateType(), invoice_no=StringType())
_DAILY_ACTIVITY_SCHEMA = build_schema(
    sales_date=DateType(),
    invoices=LongType(),
    revenue=REVENUE_TOTAL_TYPE,
    revenue_ma7=DoubleType(),
)
_SEGMENTS_SCHEMA = build_schema(customer_id=LongType(), segment=StringType())
_CUSTOMER_MONTHS_SCHEMA = build_schema(month_start=DateType(), customer_id=LongType())
_SEGMENT_REVENUE_SCHEMA = build_schema(
    sales_month=StringType(),
    segment=StringType(),
    line_count=LongType(),
    customers=LongType(),
    revenue=REVENUE_TOTAL_TYPE,
)


def _union_and_sum(group_keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum all non-key columns by ``group_keys``, treating missing columns as 0."""
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    metric_columns = [name for name in combined_df.columns if name not in group_keys]
    return combined_df.groupBy(*group_keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns]
    )


class LiveDailyActivity(StreamingJob):
    """Maintains ``daily_activity``: invoice count, revenue and its seven-day moving average for every date."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._ledger = Ledger(spark, self.output)
        self._counted = DeduplicatedTable(
            spark,
            f"{self.output}/invoice_days",
            _INVOICE_DAYS_SCHEMA,
            cluster_by_day("sales_date"),
        )
        self._series = SnapshotTable(
            spark, f"{self.output}/daily_activity", _DAILY_ACTIVITY_SCHEMA
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        new_lines_df = self._ledger.merge(batch_id, batch_df).withColumn(
            "sales_date", truncate_to_day("invoice_date")
        )
        revenue_df = new_lines_df.select("sales_date", "revenue").dropna()
        new_invoice_days_df = self._counted.append(
            batch_id, new_lines_df.select(_INVOICE_DAYS_SCHEMA.names).dropna()
        )
        invoice_counts_df = new_invoice_days_df.select(
            "sales_date", lit(1).alias("invoices")
        )
        self._series.update(
            batch_id,
            lambda previous_df: daily_series(
                _union_and_sum(
                    ["sales_date"], previous_df, revenue_df, invoice_counts_df
                )
            ),
        )

    def read(self) -> DataFrame:
        return self._series.read()


class LiveSegmentRevenue(StreamingJob):
    """Maintains ``segment_revenue``: line count, distinct customers and revenue per month and segment.

    The ``segments`` passed on the first run are persisted and remain fixed across restarts.
    Unmatched customers are assigned to ``NEW_SEGMENT``.
    """

    def __init__(self, spark: SparkSession, output: str, segments: DataFrame):
        super().__init__(spark, output)
        self._ledger = Ledger(spark, self.output)
        self._counted = DeduplicatedTable(
            spark,
            f"{self.output}/customer_months",
            _CUSTOMER_MONTHS_SCHEMA,
            cluster_by_day("month_start"),
        )
        self._totals = SnapshotTable(
            spark, f"{self.output}/segment_revenue", _SEGMENT_REVENUE_SCHEMA
        )
        segments_table = SnapshotTable(
            spark, f"{self.output}/segments", _SEGMENTS_SCHEMA
        )
        self._segments = segments_table.update(HISTORY, lambda _: segments)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        group_keys = _CUSTOMER_MONTHS_SCHEMA.names
        new_lines_df = (
            self._ledger.merge(batch_id, batch_df)
            .withColumn("month_start", truncate_to_month("invoice_date"))
            .select(*group_keys, lit(1).alias("line_count"), "revenue")
            .dropna()
        )
        new_customer_months_df = self._counted.append(
            batch_id, new_lines_df
        ).withColumn("customers", lit(1))
        # Pre-aggregate by customer and month so high-volume customers (wholesalers) don't skew the join.
        increments_df = (
            _union_and_sum(group_keys, new_lines_df, new_customer_months_df)
            .join(self._segments, "customer_id", "left")
            .fillna({"segment": NEW_SEGMENT})
            .withColumn("sales_month", format_year_month("month_start"))
            .drop(*group_keys)
        )
        self._totals.update(
            batch_id,
            lambda previous_df: _union_and_sum(
                ["sales_month", "segment"], previous_df, increments_df
            ),
        )

    def read(self) -> DataFrame:
        return self._totals.read()
