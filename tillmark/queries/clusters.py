"""Queries for clustering customers by behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import clustering
from tillmark.operators import clusters, distributions
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import get_output_tables, cast_decimals_to_double
from tillmark.schemas import CUSTOMER_MEASURES


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform and standardise the six customer measures for clustering."""
    scaled_df = clusters.cluster_features(inputs.customers(spark, data_dir))
    return scaled_df.select("customer_id", *clusters.COORDINATES)


_LOG_COLUMNS_SQL = ", ".join(
    f"ln(1 + greatest({name}, 0)::DOUBLE) AS {name}" for name in CUSTOMER_MEASURES
)
_STANDARDISED_COLUMNS_SQL = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
           ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS z_{name}"""
    for name in CUSTOMER_MEASURES
)
CLUSTER_FEATURES_SQL = sql.statement(
    sql.FEATURES_CTE,
    f"SELECT customer_id, {_STANDARDISED_COLUMNS_SQL} FROM (SELECT customer_id, {_LOG_COLUMNS_SQL} FROM features)",
)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Assign all customers to ``k`` clusters using the best of ten k-means initialisations."""
    return clustering.kmeans_clusters(inputs.customers(spark, data_dir), k)


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for k from 2 to 7, for use in an elbow plot."""
    return clustering.cluster_sweep(inputs.customers(spark, data_dir))


def customer_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the customers, selecting k by silhouette score, and save the assignments."""
    assignments_df = clustering.customer_clusters(inputs.segments(spark, data_dir))
    saved_df = get_output_tables(spark, output).write(
        "customer_clusters", assignments_df
    )
    return saved_df.select("customer_id", "segment", "cluster", "k", "silhouette")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the behavioural separation of the RFM segments by mean silhouette score."""
    return clustering.label_silhouette(inputs.segments(spark, data_dir), "segment")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each cluster's size, typical feature values and revenue share."""
    return cast_decimals_to_double(
        clusters.cluster_profile(inputs.clusters(spark, data_dir))
    )


def cluster_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each customer measure per cluster."""
    return distributions.grouped_histograms(inputs.clusters(spark, data_dir), "cluster")


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each customer measure per cluster."""
    return cast_decimals_to_double(
        distributions.cluster_box_stats(inputs.clusters(spark, data_dir))
    )


def segment_cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the customer overlap between rule-based segments and k-means clusters."""
    return clusters.segment_cluster_overlap(
        clustering.customer_clusters(inputs.segments(spark, data_dir))
    )
