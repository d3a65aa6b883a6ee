"""Streaming jobs that maintain customer features and churn scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DoubleType, LongType

from tillmark.models.churn import ChurnModel
from tillmark.operators.outreach import HIGH_RISK
from tillmark.plans.deliveries import HISTORY, CustomerFeatureStore
from tillmark.schemas import CUSTOMER_FEATURES_SCHEMA, REVENUE_TOTAL_TYPE, build_schema
from tillmark.sources.incremental import SnapshotTable
from tillmark.streaming.job import StreamingJob

_CHURN_SCORES_SCHEMA = build_schema(
    customer_id=LongType(),
    recency=LongType(),
    frequency=LongType(),
    monetary=REVENUE_TOTAL_TYPE,
    churn_probability=DoubleType(),
    flagged=BooleanType(),
)


class LiveCustomerFeatures(StreamingJob):
    """Maintain ``customer_features``, resuming from any invoice lines already stored in ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._book = CustomerFeatureStore(spark, self.output)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        self._book.apply(batch_name, batch_df)

    def read(self) -> DataFrame:
        return self._book.read().select(CUSTOMER_FEATURES_SCHEMA.names)


class LiveChurnScores(StreamingJob):
    """Maintain ``churn_scores`` using a saved model, without retraining it.

    The first run backfills the invoice lines in ``history_df`` and scores their customers immediately. Every
    batch rescores all customers, because recency also increases for inactive ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_path: str,
        history_df: DataFrame,
        risk_threshold: float = HIGH_RISK,
    ):
        super().__init__(spark, output)
        self._model = ChurnModel.load(spark, model_path)
        self._high_risk = risk_threshold
        self._book = CustomerFeatureStore(spark, self.output)
        self._scores = SnapshotTable(
            spark, f"{self.output}/churn_scores", _CHURN_SCORES_SCHEMA
        )
        self.apply(HISTORY, history_df)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        features_df = self._book.apply(batch_name, batch_df)
        is_high_risk = col("churn_probability") > self._high_risk
        self._scores.update(
            batch_name,
            lambda _: self._model.score(features_df).withColumn(
                "flagged", is_high_risk
            ),
        )

    def read(self) -> DataFrame:
        return self._scores.read()
