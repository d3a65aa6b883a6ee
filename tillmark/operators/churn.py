"""Churn datasets without target leakage: features from before a cutoff, labels from the cutoff onward."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    get,
    lit,
    size,
    sort_array,
    when,
)

from tillmark.functions.exact import as_decimal, decimal_mean, ratio
from tillmark.functions.times import TimestampLike, truncate_to_day, as_timestamp_ntz
from tillmark.operators.features import customer_features
from tillmark.operators.ordering import rank_rows
from tillmark.schemas import CHURN_DATASET_SCHEMA

TRAIN, TEST = "train", "test"


def churn_cutoff(transactions: DataFrame, fraction: float = 0.75) -> DataFrame:
    """Return one row with the midnight cutoff that has ``fraction`` of the trading dates before it.

    Using distinct trading dates rather than lines or calendar days keeps sales peaks and closures from shifting it.
    """
    if not 0 <= fraction < 1:
        raise ValueError(f"fraction must be at least 0 and below 1, not {fraction}")
    trading_dates = transactions.agg(
        sort_array(collect_set(truncate_to_day("invoice_date"))).alias("dates")
    )
    cutoff_index = floor(size("dates") * lit(as_decimal(fraction))).cast("int")
    return trading_dates.select(
        size("dates").cast("long").alias("trading_dates"),
        as_timestamp_ntz(get("dates", cutoff_index)).alias("cutoff"),
    )


def observation_features(transactions: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Compute point-in-time customer features using only lines strictly before ``cutoff``."""
    return customer_features(
        transactions.filter(col("invoice_date") < as_timestamp_ntz(cutoff)), cutoff
    )


def customer_outcomes(transactions: DataFrame, fraction: float = 0.75) -> DataFrame:
    """Return features as of the cutoff with the outcomes ``future_orders``, ``future_revenue`` and ``churn``.

    Customers first seen at or after the cutoff are excluded.
    """
    # Collect the cutoff as a literal so the filters are pushed down and each join side shuffles only its own lines.
    cutoff_row = (
        churn_cutoff(transactions, fraction)
        .select(col("cutoff").cast("string"))
        .first()
    )
    cutoff = as_timestamp_ntz(lit(cutoff_row.cutoff))
    future_totals = (
        transactions.filter(col("invoice_date") >= cutoff)
        .groupBy("customer_id")
        .agg(
            count_distinct("invoice_no").alias("future_orders"),
            F.sum("revenue").alias("future_revenue"),
        )
    )
    return (
        observation_features(transactions, cutoff)
        .join(future_totals, "customer_id", "left")
        .withColumns(
            {
                name: coalesce(name, lit(0))
                for name in ("future_orders", "future_revenue")
            }
        )
        .withColumns(
            {"churn": (col("future_orders") == 0).cast("int"), "cutoff": cutoff}
        )
    )


def churn_dataset(transactions: DataFrame, fraction: float = 0.75) -> DataFrame:
    """Build the training dataset, labelling customers with no orders at or after the cutoff as churned."""
    return customer_outcomes(transactions, fraction).select(CHURN_DATASET_SCHEMA.names)


def holdout_split(
    dataset: DataFrame, fraction: float = 0.8, order_by: str = "customer_id"
) -> DataFrame:
    """Add ``split_name``: train for the first ``fraction`` of customers sorted by ``order_by``, test for the rest.

    The split is deterministic. ``order_by="first_purchase"`` holds out the newest customers.
    """
    ranking = rank_rows(dataset, list(dict.fromkeys([order_by, "customer_id"])))
    train_size = int(as_decimal(fraction) * ranking.size)
    split_name = when(col("position") <= train_size, TRAIN).otherwise(TEST)
    return ranking.rows.withColumn("split_name", split_name).drop("position")


def in_split(name: str) -> Column:
    """Return a predicate for the rows that :func:`holdout_split` assigned to the named split."""
    return col("split_name") == name


def churn_profile(dataset: DataFrame) -> DataFrame:
    """Compute customer counts and mean pre-cutoff features for churned and active customers."""
    status = when(col("churn") == 1, "Inactive").otherwise("Active")
    measures_by_alias = {
        "avg_recency": "recency",
        "avg_frequency": "frequency",
        "avg_monetary": "monetary",
        "avg_lifetime_days": "customer_lifetime_days",
    }
    return dataset.groupBy("churn").agg(
        status.alias("status"),
        count("*").alias("customers"),
        *[
            decimal_mean(F.sum(measure), count("*")).alias(name)
            for name, measure in measures_by_alias.items()
        ],
    )


def churn_summary(dataset: DataFrame) -> DataFrame:
    """Count active and inactive customers, adding the overall churn count and rate to both rows."""
    global_window = Window.partitionBy()
    return (
        churn_profile(dataset)
        .select("churn", "status", "customers")
        .withColumn(
            "churned_customers",
            F.sum(col("churn") * col("customers")).over(global_window),
        )
        .withColumn(
            "churn_rate",
            ratio("churned_customers", F.sum("customers").over(global_window)),
        )
    )
