"""Incremental loading of invoice lines into saved tables, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tillmark.functions.times import truncate_to_month
from tillmark.operators import cleaning, features
from tillmark.operators.joins import join_lookup
from tillmark.runtime import BROADCAST_KEY_LIMIT, materialize
from tillmark.schemas import (
    CUSTOMER_FEATURES_SCHEMA,
    LINE_COLUMNS,
    REVENUE_TOTAL_TYPE,
    TRANSACTIONS_SCHEMA,
    build_schema,
)
from tillmark.sources.incremental import (
    BATCH_COLUMN,
    DeduplicatedTable,
    AppendOnlyTable,
    UpsertTable,
    cluster_by_bucket,
    cluster_by_day,
)

# Batch ID of the initial historical load.
HISTORY = "history"

_PREAGGREGATED_LINES_SCHEMA = build_schema(
    customer_id=LongType(),
    invoice_no=StringType(),
    invoice_date=TimestampNTZType(),
    quantity=LongType(),
    revenue=REVENUE_TOTAL_TYPE,
)
_SNAPSHOTS_SCHEMA = build_schema(batch_number=LongType(), snapshot=TimestampNTZType())
_SAVED_FEATURES_SCHEMA = build_schema(
    StructType(
        [
            field
            for field in CUSTOMER_FEATURES_SCHEMA
            if field.name not in ("recency", "customer_lifetime_days")
        ]
    ),
    change_type=StringType(),
)


class Ledger:
    """Clean transactions table, deduplicated across batches even when lines are resent or arrive late.

    Each batch ID is merged only once. To add to an earlier batch, suffix its ID with a dot and a
    revision, as in ``2024-04.2``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = DeduplicatedTable(
            spark,
            f"{base_dir}/clean_transactions",
            TRANSACTIONS_SCHEMA,
            cluster_by_day("invoice_date"),
            together=cleaning.purchase_key(),
        )

    def read(self) -> DataFrame:
        """Return all lines, with the revision suffix stripped from the ``loaded_in`` batch ID."""
        return self.table.read().withColumn(
            BATCH_COLUMN, substring_index(BATCH_COLUMN, ".", 1)
        )

    def merge(self, batch_id: str, raw_lines: DataFrame) -> DataFrame:
        """Clean a batch, insert the lines not already in the table, and return the inserted lines."""
        sales = cleaning.with_revenue(
            cleaning.keep_sales(cleaning.normalize_columns(raw_lines))
        )
        return self.table.append(batch_id, sales)

    def merge_by_month(self, feed: DataFrame) -> None:
        """Merge a feed as one batch per month of ``received_at``, oldest first.

        Each month's revision is an order-independent checksum of its lines, so a rerun skips only the
        months already merged with identical content.
        """
        received_month = truncate_to_month("received_at")
        checksum_expr = F.sum(
            xxhash64(*LINE_COLUMNS, *map(isnull, LINE_COLUMNS)).cast("decimal(28)")
        )
        for month, count, checksum in sorted(
            feed.groupBy(received_month).agg(F.count("*"), checksum_expr).collect()
        ):
            self.merge(
                f"{month.isoformat()[:7]}.{count}.{checksum}",
                feed.filter(received_month == month),
            )


class CustomerFeatureStore:
    """Customer features maintained incrementally from a :class:`Ledger`. Each batch upserts only changed customers.

    A late-arriving line can change an order's timestamp or the intervals between orders, so changed customers are
    recomputed from their full history. This uses a much smaller, pre-aggregated copy of the ledger, clustered by
    customer. Recency changes for every customer, so it is computed at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        broadcast_limit: int = BROADCAST_KEY_LIMIT,
    ):
        self.ledger = Ledger(spark, base_dir)
        self.table = UpsertTable(
            spark,
            f"{base_dir}/customer_features",
            _SAVED_FEATURES_SCHEMA,
            key="customer_id",
        )
        self._condensed = AppendOnlyTable(
            spark,
            f"{base_dir}/condensed_lines",
            _PREAGGREGATED_LINES_SCHEMA,
            cluster_by_bucket("customer_id"),
        )
        self._snapshots = AppendOnlyTable(
            spark, f"{base_dir}/snapshots", _SNAPSHOTS_SCHEMA
        )
        self._broadcast_limit = broadcast_limit

    def read(self) -> DataFrame:
        """Return the current features, with each customer's ``change_type`` for the latest batch."""
        num_applied = self.table.size()
        snapshot = (
            self._snapshots.read()
            .filter(col("batch_number") < num_applied)
            .agg(F.max("snapshot"))
            .scalar()
        )
        in_latest_batch = col(BATCH_COLUMN).isin(
            self.table.batches(max(num_applied - 1, 0))
        )
        change_type = (
            when(in_latest_batch, col("change_type"))
            .otherwise("unchanged")
            .alias("change_type")
        )
        return features.with_recency_and_lifetime(self.table.read(), snapshot).select(
            *CUSTOMER_FEATURES_SCHEMA.names, change_type
        )

    def apply(self, batch_id: str, raw_lines: DataFrame) -> DataFrame:
        """Merge a batch into the ledger and return the updated features."""
        self.ledger.merge(batch_id, raw_lines)
        return self.catch_up()

    def start_from(self, history: DataFrame) -> DataFrame:
        """Load ``history`` and return all its clean, pre-aggregated lines. A new store avoids cleaning them twice."""
        is_initial_load = not self.ledger.table.size()
        self.apply(HISTORY, history)
        if is_initial_load:
            return self._condensed.read_batch(HISTORY)
        return features.preaggregate_lines(cleaning.clean_transactions(history))

    def catch_up(self) -> DataFrame:
        """Apply all pending ledger batches to the features, including any left by an interrupted run."""
        num_applied = self.table.size()
        for batch_number, batch_id in enumerate(
            self.ledger.table.batches(num_applied), num_applied
        ):
            lines = self._condensed.append(
                batch_id,
                features.preaggregate_lines(self.ledger.table.read_batch(batch_id)),
            )
            self._snapshots.append(
                batch_id,
                features.snapshot_time(lines).withColumn(
                    "batch_number", lit(batch_number)
                ),
            )
            self.table.append(
                batch_id,
                (
                    self._rebuilt(batch_id, lines)
                    if batch_number
                    else _build_feature_changes(lines, "inserted")
                ),
            )
        return self.read()

    def _rebuilt(self, batch_id: str, new_lines: DataFrame) -> DataFrame:
        """Recompute features for customers with new order lines in the batch."""
        changed_ids = materialize(
            new_lines.dropna(subset="invoice_no").select("customer_id").distinct()
        )
        candidate_lines = self._condensed.read_near(changed_ids)
        lines = join_lookup(
            candidate_lines,
            changed_ids,
            "customer_id",
            "invoice_no",
            self._broadcast_limit,
        )
        earlier_orders = lines.filter(col(BATCH_COLUMN) != batch_id).dropna()
        existing_customers = earlier_orders.select(
            "customer_id", lit("updated").alias("known")
        )
        changes = _build_feature_changes(lines, "inserted").join(
            existing_customers.distinct(), "customer_id", "left"
        )
        return changes.withColumn("change_type", coalesce("known", "change_type"))


def _build_feature_changes(lines: DataFrame, change_type: str) -> DataFrame:
    return features.customer_rollup(features.order_rollup(lines)).withColumn(
        "change_type", lit(change_type)
    )
