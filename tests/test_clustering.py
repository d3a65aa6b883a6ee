"""Test k-means and silhouette scores against brute-force references, and reports on cluster assignments."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.samples import create_customer_features_df
from tillmark.models import clustering, kmeans
from tillmark.operators import clusters, distributions
from tillmark.operators.rfm import rfm_segments
from tillmark.runtime import materialize, create_local_df
from tillmark.schemas import CUSTOMER_MEASURES


@pytest.fixture(scope="module")
def points(customers):
    features_pdf = clusters.cluster_features(customers).toPandas()
    return features_pdf.set_index("customer_id")[list(clusters.COORDINATES)]


@pytest.fixture(scope="module")
def assignment(customers):
    return materialize(clustering.customer_clusters(rfm_segments(customers)))


@pytest.fixture(scope="module")
def uneven(assignment):
    """Return the cluster assignment with an added singleton cluster, where every measure has zero range."""
    is_singleton = col("customer_id") == assignment.agg(F.max("customer_id")).first()[0]
    return assignment.withColumn(
        "cluster", when(is_singleton, 9).otherwise(col("cluster"))
    )


def capped_measures(assignment):
    """Yield the exact values for each cluster and measure, capped at that cluster's 95th percentile."""
    for cluster, members in assignment.toPandas().groupby("cluster"):
        for measure in CUSTOMER_MEASURES:
            values = [Fraction(str(value)) for value in members[measure]]
            cap = brute_force.quantile(values, "0.95")
            yield cluster, measure, [min(value, cap) for value in values]


def test_kmeans_converges_and_matches_reference_inertia(customers, points):
    fit = (
        clustering.kmeans_clusters(customers, k=4)
        .toPandas()
        .set_index("customer_id")
        .loc[points.index]
    )
    centroids = points.groupby(fit.cluster).mean()
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.z_monetary.is_monotonic_decreasing
    assert (distances.argmin(axis=1) == fit.cluster).mean() >= 0.99
    assert fit.squared_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(fit)), fit.cluster]
    )
    assert fit.squared_distance.sum() <= 1.01 * brute_force.best_inertia(
        points.to_numpy(), 4
    )


def test_all_restarts_converge_on_full_dataset_before_best_fit_is_selected(spark):
    features = np.random.default_rng(0).normal(size=(5000, 2))
    fit_args = (
        create_local_df(spark, features.tolist(), "x double, y double"),
        ["x", "y"],
        features[:20],
        [5],
    )
    fits = kmeans.fit_kmeans_restarts(*fit_args)
    assert len(fits) > 3
    for fit in fits:
        assigned, nearest = (
            kmeans.nearest_centre(features, centres)
            for centres in (fit.centres, fit.clusters.means)
        )
        assert np.mean(assigned != nearest) <= 0.005
    assert kmeans.fit_kmeans(*fit_args)[0].inertia == pytest.approx(
        min(fit.inertia for fit in fits)
    )


def test_label_silhouette_supports_high_cardinality_labels(customers, points):
    actual = clustering.label_silhouette(
        customers.withColumn("branch", col("customer_id") % 100), "branch"
    ).collect()
    expected = brute_force.silhouette_scores(
        points.to_numpy(), points.index.to_numpy() % 100
    )
    assert len(actual) == 101
    assert actual[-1].mean_silhouette == pytest.approx(expected.mean(), abs=0.005)


def test_cluster_assignment_is_independent_of_partitioning(customers, assignment):
    actual = clustering.customer_clusters(materialize(customers.repartition(5)))
    assert_rows_equal(
        actual.select("customer_id", "cluster", "k"),
        assignment.select("customer_id", "cluster", "k"),
    )


def test_selected_fit_has_best_silhouette_in_sweep(customers, points, assignment):
    sweep = clustering.cluster_sweep(customers).toPandas().set_index("k")
    selected = assignment.toPandas().set_index("customer_id").loc[points.index]
    expected = brute_force.silhouette_scores(
        points.to_numpy(), selected.cluster.to_numpy()
    ).mean()

    assert list(sweep.index) == [2, 3, 4, 5, 6, 7]
    assert set(sweep.customers) == {len(points)}
    assert sweep.inertia.is_monotonic_decreasing
    assert all(
        sweep.inertia[k] <= 1.03 * brute_force.best_inertia(points.to_numpy(), k)
        for k in sweep.index
    )
    assert set(selected.k) == {sweep.silhouette.loc[:6].idxmax()}
    assert selected.silhouette.to_numpy() == pytest.approx(expected, abs=0.005)


def test_recovers_synthetic_clusters_when_a_third_of_customers_are_identical(spark):
    noise = np.random.default_rng(1).lognormal(0, 0.1, (1200, 5))
    centres = np.repeat(
        [(5, 200, 90_000, 9000, 380), (60, 12, 1500, 150, 120)], 600, axis=0
    )
    measures = (centres * noise).astype(int).tolist() + [(300, 1, 10, 1, 0)] * 600
    actual = clustering.customer_clusters(create_customer_features_df(spark, measures))
    assert_rows_equal(
        actual.select("customer_id", "cluster", "k"),
        [(n, n // 600, 3) for n in range(1800)],
    )


def test_rare_extreme_outliers_form_their_own_cluster(spark):
    inliers = (
        np.random.default_rng(3)
        .lognormal([4, 1, 5, 3, 3], 0.5, (60_000, 5))
        .astype(int)
        + 1
    )
    outliers = [(50, 3, 10**12 + n, 10**11, 20) for n in range(3)]
    customers_df = materialize(
        create_customer_features_df(spark, outliers + inliers.tolist()).repartition(4)
    )
    actual = clustering.kmeans_clusters(customers_df, k=8)
    assert_rows_equal(actual.where("cluster = 0").select("customer_id"), zip(range(3)))


def test_too_few_distinct_points(spark):
    two_points_df = create_customer_features_df(
        spark, [(1, 1, 900, 1, 0)] * 3 + [(1, 1, 5, 1, 0)] * 2
    )
    assert_rows_equal(
        clustering.kmeans_clusters(two_points_df, k=4),
        [(n, int(n >= 3), 0.0) for n in range(5)],
    )
    for customers_df in (two_points_df, create_customer_features_df(spark, [])):
        assert clustering.customer_clusters(customers_df).isEmpty()
        assert clustering.cluster_sweep(customers_df).isEmpty()
    assert clustering.kmeans_clusters(create_customer_features_df(spark, [])).isEmpty()


def test_near_duplicate_points_get_separate_clusters(spark):
    spends = ["5", "1000000", "1000000.0001", "1000000.0002"]
    actual = clustering.kmeans_clusters(
        create_customer_features_df(spark, [(1, 1, spend, 1, 0) for spend in spends]),
        k=4,
    )
    assert sorted(row.cluster for row in actual.collect()) == [0, 1, 2, 3]


def test_label_silhouette_matches_pairwise_reference_including_small_groups(
    assignment, points
):
    ids = sorted(points.index)
    label = when(col("customer_id") == ids[1], "alone").when(
        col("customer_id").isin(ids[2:5]), "trio"
    )
    labelled_df = assignment.withColumn("segment", coalesce(label, "segment"))
    labels = (
        labelled_df.toPandas()
        .set_index("customer_id")
        .loc[points.index]
        .segment.to_numpy()
    )
    expected = brute_force.silhouette_scores(points.to_numpy(), labels)

    actual = clustering.label_silhouette(labelled_df).collect()
    assert {row.segment for row in actual} == {*labels, "All"}
    for row in actual:
        segment_mask = (labels == row.segment) | (row.segment == "All")
        assert row.customers == segment_mask.sum()
        assert row.mean_silhouette == pytest.approx(
            expected[segment_mask].mean(), abs=0.005
        )


def test_silhouette_is_accurate_when_a_segment_is_mostly_duplicates(spark):
    random_measures = (
        np.random.default_rng(2).lognormal([4, 1, 5, 3, 3], 1, (3000, 5)).astype(int)
        + 1
    )
    customers_df = create_customer_features_df(
        spark, random_measures.tolist() + [(900, 1, 2, 1, 0)] * 3000
    )
    labelled_df = customers_df.withColumn(
        "segment", (col("monetary") > 150).cast("string")
    )
    pdf = clusters.cluster_features(labelled_df).toPandas()
    expected = brute_force.silhouette_scores(
        pdf[list(clusters.COORDINATES)].to_numpy(), pdf.segment.to_numpy()
    )
    for segment, _, actual in (
        clustering.label_silhouette(labelled_df).where("segment <> 'All'").collect()
    ):
        assert actual == pytest.approx(
            expected[pdf.segment == segment].mean(), abs=0.01
        )


def test_silhouette_of_degenerate_labellings(spark):
    duplicates_df = create_customer_features_df(
        spark, [(1, 1, 5, 1, 0)] * 4 + [(9, 2, 70, 3, 4)] * 2
    )
    single_label_df = duplicates_df.withColumn("segment", lit("only"))
    pairs_df = duplicates_df.withColumn("segment", (col("customer_id") / 2).cast("int"))
    assert_rows_equal(
        clustering.label_silhouette(single_label_df),
        [("only", 6, None), ("All", 6, None)],
    )
    assert_rows_equal(
        clustering.label_silhouette(pairs_df),
        [("0", 2, 0.0), ("1", 2, 0.0), ("2", 2, 1.0), ("All", 6, 1 / 3)],
    )


def test_cluster_histograms(uneven):
    expected = []
    for cluster, measure, values in capped_measures(uneven):
        margin = Fraction(1, 2) if min(values) == max(values) else 0
        low, width = min(values) - margin, (max(values) - min(values) + 2 * margin) / 40
        counts = Counter(min((value - low) // width, 39) for value in values)
        expected += [
            (
                cluster,
                measure,
                n + 1,
                float(low + n * width),
                float(low + (n + 1) * width),
                counts[n],
            )
            for n in range(40)
        ]
    assert_rows_equal(distributions.grouped_histograms(uneven, "cluster"), expected)


def test_recurring_decimals_on_bin_edges_fall_in_the_upper_bin(spark):
    thirds_df = create_customer_features_df(
        spark, [(1, 3, spend, 1, 0) for spend in range(1, 42)]
    ).withColumn("cluster", lit(0))
    actual = distributions.grouped_histograms(
        thirds_df, "cluster", ["avg_order_value"], cap=1
    )
    assert_rows_equal(
        actual.select("bin_no", "customers"), [(n, 1) for n in range(1, 40)] + [(40, 2)]
    )


def test_cluster_box_stats(uneven):
    expected = []
    for cluster, measure, values in capped_measures(uneven):
        quartiles = [
            brute_force.quantile(values, level)
            for level in ("0", "0.25", "0.5", "0.75", "1")
        ]
        max_whisker_length = (quartiles[3] - quartiles[1]) * Fraction(3, 2)
        lower = min(
            value for value in values if value >= quartiles[1] - max_whisker_length
        )
        upper = max(
            value for value in values if value <= quartiles[3] + max_whisker_length
        )
        expected.append(
            (cluster, measure, len(values), *map(float, [*quartiles, lower, upper]))
        )
    assert_rows_equal(distributions.cluster_box_stats(uneven), expected)


def test_cluster_profile(uneven):
    def round_half_up(value, digits):
        return Fraction(math.floor(value * 10**digits + Fraction(1, 2)), 10**digits)

    groups = dict(list(uneven.toPandas().groupby("cluster")))
    totals = {
        cluster: round_half_up(Fraction(sum(members.monetary)), 2)
        for cluster, members in groups.items()
    }
    total_customers = sum(map(len, groups.values()))
    expected = []
    for cluster, members in groups.items():
        means = [
            sum(Fraction(str(v)) for v in members[name]) / len(members)
            for name in CUSTOMER_MEASURES[:4]
        ]
        shares = [
            Fraction(len(members), total_customers),
            totals[cluster] / sum(totals.values()),
        ]
        metrics = [
            *(round_half_up(mean, 2) for mean in means),
            totals[cluster],
            *(round_half_up(100 * s, 1) for s in shares),
        ]
        expected.append((cluster, len(members), *map(float, metrics)))
    assert_rows_equal(clusters.cluster_profile(uneven), expected)


def test_segment_cluster_overlap(uneven):
    pair_counts = Counter(map(tuple, uneven.select("segment", "cluster").collect()))
    sizes = Counter(label for pair in pair_counts.elements() for label in pair)
    assert_rows_equal(
        clusters.segment_cluster_overlap(uneven),
        [
            (s, c, n, sizes[s], sizes[c], n / sizes[s], n / sizes[c])
            for (s, c), n in pair_counts.items()
        ],
    )
