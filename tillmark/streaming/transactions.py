"""Streaming jobs that maintain the clean transactions table."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.deliveries import Ledger
from tillmark.schemas import TRANSACTIONS_SCHEMA, WORKBOOK_VALIDATION_SCHEMA
from tillmark.sources.incremental import AppendOnlyTable
from tillmark.sources.workbooks import decode_workbooks
from tillmark.streaming.job import StreamingJob


class LiveTransactions(StreamingJob):
    """Cleans a feed of invoice lines and writes each line to ``clean_transactions`` exactly once."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ledger = Ledger(spark, self.output)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.ledger.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.ledger.read().select(TRANSACTIONS_SCHEMA.names)


class LiveWorkbooks(LiveTransactions):
    """Ingests a stream of workbooks into ``clean_transactions``.

    Invalid workbooks are recorded in ``rejected_files`` without failing the query.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rejected = AppendOnlyTable(
            spark, f"{self.output}/rejected_files", WORKBOOK_VALIDATION_SCHEMA
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        decoded = decode_workbooks(batch_df)
        self.rejected.append(batch_id, decoded.rejected)
        super().apply(batch_id, decoded.lines)
