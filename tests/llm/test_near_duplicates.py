"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    Document,
    assert_columns_preserved,
    replace_words,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tillmark.llm.components import connected_components
from tillmark.llm.near_duplicates import NearDuplicateSettings, cluster_near_duplicates
from tillmark.llm.weighted_shingles import WeightedMinHashSampler, fit_idf_weights
from tillmark.runtime import create_local_df


def tf_idf(texts, min_doc_fraction):
    term_freqs = []
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        term_freqs.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    idf = {
        shingle: 1 - math.log(max(count / len(texts), min_doc_fraction))
        for shingle, count in doc_freqs.items()
    }
    return [
        {shingle: (1 + math.log(tf)) * idf[shingle] for shingle, tf in counts.items()}
        for counts in term_freqs
    ]


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_near_duplicate_groups():
    """Return texts with a large cluster, near misses that match each other, a transitive chain and a shared passage."""
    rng = random.Random(5)
    original = generate_text("original", 200)
    chain_base = generate_text("chain", 150)
    variants = [
        replace_words(original, *rng.sample(range(190), rng.randint(1, 4)))
        for _ in range(120)
    ]
    near_misses = [
        replace_words(original, *range(n, 180, 30), *extra)
        for n in range(3, 15, 6)
        for extra in ((), (188,))
    ]
    chain = [replace_words(chain_base, *range(3, 7 * n, 7)) for n in range(20)]
    overlapping = [
        f"{generate_text('passage', 100)} {generate_text(n, 10 + n)}" for n in range(40)
    ]
    repetitive = [
        generate_text("verse", 30) + f" {generate_text('chorus', 20)}" * n
        for n in range(1, 6)
    ]
    unrelated = [generate_text(f"other {n}", 60) for n in range(150)]
    return list(
        dict.fromkeys(
            [
                *variants,
                *near_misses,
                *chain,
                *overlapping,
                *repetitive,
                *unrelated,
                "Hi there",
                "hi, there!",
            ]
        )
    )


@pytest.mark.parametrize(
    "matching",
    [NearDuplicateSettings(), NearDuplicateSettings(bands=12, rows=1)],
    ids=["default", "crowded buckets"],
)
def test_clusters_match_pairwise_reference(spark, matching):
    texts = make_near_duplicate_groups()
    vectors = tf_idf(texts, matching.rare_share)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if weighted_jaccard(vectors[a], vectors[b]) >= 0.8
    ]
    cluster_ids = reference_connected_components(len(texts), edges)
    text_indices = [*range(len(texts)), *[0] * 200, 130, len(texts) - 5]
    cluster_sizes = Counter(cluster_ids[i] for i in text_indices)
    assert 5 < sum(size > 1 for size in cluster_sizes.values()) < len(cluster_sizes) / 2

    result_df = cluster_near_duplicates(
        create_documents_df(
            spark, [Document(n, texts[i]) for n, i in enumerate(text_indices)]
        ),
        matching,
    )
    expected = [
        (n, cluster_ids[i], cluster_sizes[cluster_ids[i]], n == cluster_ids[i])
        for n, i in enumerate(text_indices)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "class_size", "kept"), expected
    )


def test_weights_use_exact_document_frequencies_across_partitions(spark):
    texts = make_near_duplicate_groups()
    vectors = tf_idf(texts, 0.03)
    idf_model = fit_idf_weights(
        create_local_df(spark, zip(texts), "text string").repartition(5), 5, 0.03
    )
    for text, vector in zip(texts, vectors):
        assert sorted(
            idf_model.vector(text)[1] * (1 - math.log(0.03))
        ) == pytest.approx(sorted(vector.values()))
        assert idf_model.similarity(text, texts[0]) == pytest.approx(
            weighted_jaccard(vector, vectors[0])
        )


@pytest.mark.parametrize("size", [20, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=200, rows=5)
    shingles = rng.integers(-(2**63), 2**63, size)
    weights = rng.uniform(0.2, 8, size)
    for other_weights in (0.8 * weights, 3 * weights, rng.uniform(0.2, 8, size)):
        collision_rate = np.mean(
            sampler.samples(shingles, weights)
            == sampler.samples(shingles, other_weights)
        )
        assert collision_rate == pytest.approx(
            np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum(),
            abs=0.05,
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(40)] + [(199, n) for n in range(50, 200)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    expected = [
        (node, label)
        for node, label in enumerate(reference_connected_components(400, edges))
        if node != label
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "one long, other long")),
        expected,
    )


def test_assigns_cluster_to_all_edge_case_rows(spark):
    rows = cluster_near_duplicates(
        create_documents_df(spark, edge_case_documents(), clashing=True)
    ).collect()
    assert_rows_equal([row[:4] for row in rows], edge_case_documents())
    duplicates = [
        (row.doc_id, row.class_id, row.class_size, row.kept)
        for row in rows
        if row.class_size > 1
    ]
    assert_rows_equal(
        duplicates,
        [
            (None, 1, 3, False),
            (1, 1, 3, True),
            (2, 1, 3, False),
            *[(7, 7, 2, True)] * 2,
        ],
    )
    assert_columns_preserved(rows, "kept", "class_id")
