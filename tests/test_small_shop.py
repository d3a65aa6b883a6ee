"""Operator tests against hand-calculated results for a 17-line ledger."""

from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tillmark.operators import (
    churn,
    cohorts,
    customers,
    features,
    products,
    rfm,
    timeseries,
)
from tillmark.runtime import materialize


def test_rfm_features_scores_and_segments(small_shop):
    segments_df = rfm.rfm_segments(materialize(features.customer_features(small_shop)))
    assert_rows_equal(
        segments_df.drop("first_purchase", "last_purchase", "rfm_score"),
        [
            (1, 4, 135.0, 22, 33.75, 1, 116, 115 / 3, 5, 5, 5, "Loyal Customer"),
            (2, 2, 40.0, 5, 20.0, 89, 0, 0.0, 1, 3, 2, "At Risk/Lost"),
            (3, 2, 40.0, 8, 20.0, 26, 53, 53.0, 3, 3, 2, "Low Value"),
            (4, 1, 3.0, 2, 3.0, 37, 0, None, 2, 1, 1, "At Risk/Lost"),
            (5, 1, 100.0, 5, 100.0, 13, 0, None, 4, 1, 4, "Low Value"),
        ],
    )
    assert_rows_equal(
        rfm.segment_profile(segments_df, digits=0, include_empty=False),
        [
            ("Loyal Customer", 1, 1.0, 4.0, 135.0, 135.0, 42.5),
            ("Low Value", 2, 20.0, 2.0, 70.0, 140.0, 44.0),
            ("At Risk/Lost", 2, 63.0, 2.0, 22.0, 43.0, 13.5),
        ],
    )


def test_segment_band_boundaries_with_and_without_champions(spark):
    scores_df = spark.range(3, 16).select(col("id").alias("rfm_score"))

    def get_score_ranges(bands):
        return (
            rfm.with_segment(scores_df, bands)
            .groupBy("segment")
            .agg(F.min("rfm_score"), F.max("rfm_score"))
        )

    segment_names = list(rfm.SEGMENT_BANDS)
    assert_rows_equal(
        get_score_ranges(rfm.SEGMENT_BANDS),
        zip(segment_names, [3, 8, 11, 13], [7, 10, 12, 15]),
    )
    assert_rows_equal(
        get_score_ranges(rfm.BANDS_WITH_CHAMPIONS),
        zip(segment_names, [3, 7, 10, 13, 15], [6, 9, 12, 14, 15]),
    )


def test_explicit_snapshot_changes_recency_without_filtering_rows(small_shop):
    assert features.snapshot_time(small_shop).first().snapshot == datetime(
        2021, 5, 1, 16
    )
    features_df = features.customer_features(small_shop, date(2021, 4, 5))
    assert_rows_equal(
        features_df.select("customer_id", "frequency", "recency"),
        [(1, 4, -26), (2, 2, 62), (3, 2, 0), (4, 1, 10), (5, 1, -14)],
    )


def test_preaggregation_preserves_customer_features(transactions):
    preaggregated_df = features.preaggregate_lines(transactions)
    assert_rows_equal(
        features.customer_features(preaggregated_df),
        features.customer_features(transactions),
    )


def test_wide_cohort_matrix(small_shop):
    wide_df = cohorts.wide_cohort_matrix(cohorts.cohort_retention(small_shop))
    assert wide_df.columns == ["cohort_month", "1", "2", "3", "4"]
    assert_rows_equal(
        wide_df,
        [
            ("2021-01", 1.0, 1.0, 0.5, 0.5),
            ("2021-02", 1.0, None, 1.0, None),
            ("2021-03", 1.0, None, None, None),
            ("2021-04", 1.0, None, None, None),
        ],
    )


def test_sale_at_cutoff_counts_as_future_order(small_shop):
    churn_df = materialize(churn.churn_dataset(small_shop))
    assert churn_df.first().cutoff == datetime(2021, 4, 5)
    assert_rows_equal(
        churn_df.select("customer_id", "frequency", "future_orders", "churn"),
        [(1, 3, 1, 0), (2, 2, 0, 1), (3, 1, 1, 0), (4, 1, 0, 1)],
    )
    split_df = churn.holdout_split(churn_df, 0.5, order_by="last_purchase")
    assert_rows_equal(
        split_df.filter(churn.in_split(churn.TRAIN)).select("customer_id"), [(2,), (3,)]
    )


def test_tied_customers_have_same_rank_and_cumulative_share(small_shop):
    assert_rows_equal(
        customers.top_customers(small_shop, n=3).select(
            "customer_id", "revenue_rank", "cumulative_pct"
        ),
        [(1, 1, 42.5), (5, 2, 73.9), (2, 3, 99.1), (3, 3, 99.1)],
    )


def test_pareto_threshold_with_default_and_custom_shares(small_shop):
    assert_rows_equal(customers.pareto_threshold(small_shop), [(3, 5, 60.0)])
    assert_rows_equal(customers.pareto_threshold(small_shop, share=1), [(5, 5, 100.0)])
    assert_rows_equal(
        customers.pareto_threshold(small_shop.filter("customer_id IN (2, 3)"), 0.5),
        [(1, 2, 50.0)],
    )


def test_rule_segments_with_custom_rules_and_as_of_time(small_shop):
    rules = [
        customers.SegmentRule("Big", 30, min_spend=100),
        customers.SegmentRule("Regular", 90, min_orders=2),
    ]
    assert_rows_equal(
        customers.rule_segments(small_shop, "2021-05-02", rules).select(
            "customer_id", "recency_days", "segment"
        ),
        [
            (1, 1, "Big"),
            (2, 89, "Regular"),
            (3, 27, "Regular"),
            (4, 37, "Lost"),
            (5, 13, "Big"),
        ],
    )


def test_frequent_products_min_orders_is_exclusive(small_shop):
    assert_rows_equal(
        products.frequent_products(small_shop, min_orders=4),
        [("A", "Mug", 5, 20, 100.0)],
    )


def test_moving_average_includes_days_without_sales(small_shop):
    series = timeseries.revenue_moving_average(
        timeseries.daily_activity(small_shop), days=2
    ).collect()
    assert len(series) == 117
    assert [row.revenue_ma2 for row in sorted(series)[:3]] == [None, 15.0, 0.0]
