"""Streaming job that raises an alert for an inactive VIP customer and closes it on their next purchase."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit
from pyspark.sql.types import LongType, TimestampNTZType

from tillmark.functions.times import truncate_to_day, days
from tillmark.operators.cleaning import keep_sales
from tillmark.operators.outreach import VIP_SHARE, with_value_position
from tillmark.plans.deliveries import HISTORY
from tillmark.schemas import build_schema
from tillmark.sources.incremental import SnapshotTable
from tillmark.streaming.job import StreamingJob

_TIMESTAMP_TYPE = TimestampNTZType()
_STREAM_CLOCK_SCHEMA = build_schema(received_at=_TIMESTAMP_TYPE)
_INACTIVITY_PERIODS_SCHEMA = build_schema(
    customer_id=LongType(), silent_from=_TIMESTAMP_TYPE, ended_at=_TIMESTAMP_TYPE
)
_ALERTS_SCHEMA = build_schema(
    customer_id=LongType(),
    silent_from=_TIMESTAMP_TYPE,
    alert_at=_TIMESTAMP_TYPE,
    ended_at=_TIMESTAMP_TYPE,
)


class LiveVipSilences(StreamingJob):
    """Maintains ``vip_alerts``: one row per VIP and inactivity period of at least ``silent_days``.

    VIPs are selected from ``customers`` on the first run. A purchase can only shorten an inactivity
    period, so the state holds only each VIP's open period and those that meet the threshold, and no
    deduplication is needed. Open periods are measured up to the latest ``received_at`` seen, never
    up to wall-clock time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        customers: DataFrame,
        silent_days: int = 30,
        vip_share: float = VIP_SHARE,
    ):
        if silent_days < 1:
            raise ValueError(f"silent_days must be at least 1, not {silent_days}")
        super().__init__(spark, output)
        self._alert_at = col("silent_from") + days(silent_days)
        self._clock = SnapshotTable(spark, f"{self.output}/clock", _STREAM_CLOCK_SCHEMA)
        self._silences = SnapshotTable(
            spark, f"{self.output}/silences", _INACTIVITY_PERIODS_SCHEMA
        )
        self._alerts = SnapshotTable(spark, f"{self.output}/vip_alerts", _ALERTS_SCHEMA)
        self._silences.update(
            HISTORY, lambda _: _init_inactivity_periods(customers, vip_share)
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        arrival_times_df = batch_df.select("received_at")
        clock_df = self._clock.update(
            batch_id,
            lambda previous_df: previous_df.union(arrival_times_df).agg(
                F.max("received_at").alias("received_at")
            ),
        )
        periods_df = self._silences.update(
            batch_id, partial(self._interrupted_by, batch_df)
        )
        is_alert_due = coalesce("ended_at", clock_df.scalar()) >= self._alert_at
        self._alerts.update(
            batch_id,
            lambda _: periods_df.filter(is_alert_due).withColumn(
                "alert_at", self._alert_at
            ),
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _interrupted_by(self, batch_df: DataFrame, periods_df: DataFrame) -> DataFrame:
        """Split inactivity periods at the batch's purchases.

        Only each customer's first and last purchase of a day are needed.
        """
        daily_purchases_df = (
            keep_sales(batch_df)
            .groupBy("customer_id", truncate_to_day("invoice_date").alias("day"))
            .agg(
                F.min("invoice_date").alias("first"),
                F.max("invoice_date").alias("last"),
            )
            .drop("day")
        )
        start = col("silent_from")
        end = col("ended_at")
        overlapping_df = periods_df.join(daily_purchases_df, "customer_id").filter(
            (col("last") > start) & (end.isNull() | (col("first") < end))
        )
        next_purchase_at = lead("first").over(
            Window.partitionBy("customer_id", start).orderBy("last")
        )
        return (
            overlapping_df.unionByName(
                periods_df.withColumns({"first": start, "last": start})
            )
            .select("customer_id", "last", coalesce(next_purchase_at, end))
            .toDF(*_INACTIVITY_PERIODS_SCHEMA.names)
            .filter(end.isNull() | (end >= self._alert_at))
        )


def _init_inactivity_periods(customers: DataFrame, vip_share: float) -> DataFrame:
    ranked_df = with_value_position(
        customers.select("customer_id", "monetary", "last_purchase"), vip_share
    )
    return ranked_df.filter("high_value").select(
        "customer_id",
        col("last_purchase").alias("silent_from"),
        lit(None).cast(_TIMESTAMP_TYPE).alias("ended_at"),
    )
