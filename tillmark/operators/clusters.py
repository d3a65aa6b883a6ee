"""Feature scaling for customer clustering, and reports on cluster assignments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit, log1p, stddev_pop, struct

from tillmark.functions.exact import MEASURE_TYPE, percentage, ratio, rounded_ratio
from tillmark.schemas import CUSTOMER_MEASURES, RFM_MEASURES

COORDINATES = tuple(f"z_{name}" for name in CUSTOMER_MEASURES)


def cluster_features(customers: DataFrame) -> DataFrame:
    """Add the six ``z_`` features: z-scores of the log-scaled measures, using the population standard deviation.

    The log transform keeps a few very large customers from dominating the clusters. A constant
    measure becomes 0.
    """
    log_features = {
        z_name: log1p(greatest(F.col(name).cast("double"), lit(0.0)))
        for z_name, name in zip(COORDINATES, CUSTOMER_MEASURES)
    }
    stats = customers.agg(
        *[
            struct(F.min(col) < F.max(col), avg(col), stddev_pop(col))
            for col in log_features.values()
        ]
    ).first()
    return customers.withColumns(
        {
            z_name: (col - mean) / stddev if has_variance else lit(0.0)
            for (z_name, col), (has_variance, mean, stddev) in zip(
                log_features.items(), stats
            )
        }
    )


def cluster_profile(clusters: DataFrame, digits: int = 2) -> DataFrame:
    """Compute the size, mean measures and revenue share of each cluster."""
    cluster_size = count("*")
    global_window = Window.partitionBy()
    avg_order_value_sum = F.sum(F.col("avg_order_value").cast(MEASURE_TYPE))
    profile = clusters.groupBy("cluster").agg(
        cluster_size.alias("customers"),
        *[
            rounded_ratio(F.sum(name), cluster_size, digits).alias(f"avg_{name}")
            for name in RFM_MEASURES
        ],
        rounded_ratio(avg_order_value_sum, cluster_size, digits).alias(
            "avg_order_value"
        ),
        F.round(F.sum("monetary"), digits).alias("total_revenue"),
    )
    return profile.withColumns(
        {
            "pct_customers": percentage(
                "customers", F.sum("customers").over(global_window)
            ),
            "pct_revenue": percentage(
                "total_revenue", F.sum("total_revenue").over(global_window)
            ),
        }
    )


def segment_cluster_overlap(clusters: DataFrame) -> DataFrame:
    """Count customers per (segment, cluster) pair, with their share of the segment and of the cluster."""

    def sum_by(group_col: str) -> Column:
        return F.sum("customers").over(Window.partitionBy(group_col))

    return (
        clusters.groupBy("segment", "cluster")
        .agg(count("*").alias("customers"))
        .withColumns(
            {
                "segment_customers": sum_by("segment"),
                "cluster_customers": sum_by("cluster"),
            }
        )
        .withColumn("share_of_segment", ratio("customers", "segment_customers"))
        .withColumn("share_of_cluster", ratio("customers", "cluster_customers"))
    )
