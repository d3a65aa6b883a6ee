"""Test that temperature weights match their definition and that sampling meets each source's quota."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import length

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    Document,
    assert_columns_preserved,
    assert_runs_in_jvm,
    create_documents_df,
    edge_case_documents,
)
from tillmark.llm.mixing import MixtureSettings, mix_sources, temperature_weights
from tillmark.runtime import create_local_df

SOURCE_SIZES = {"huge": 900, "middle": 200, None: 60, "small": 25}
DOCUMENTS = [
    Document(1000 * source_index + n, "word " * (1 + n % 19), source=source)
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size)
]
MIXTURE_SETTINGS = MixtureSettings(target_entropy=0.85, max_epochs=10, block_tokens=200)


def weights(spark, **settings):
    sources_df = create_local_df(spark, zip([9000, 900, 90, 10]), "tokens long")
    return temperature_weights(sources_df, MixtureSettings(**settings)).collect()


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(create_documents_df(spark, DOCUMENTS), MIXTURE_SETTINGS)


@pytest.mark.parametrize("target", [0.5, 0.9, 1.0])
def test_exponent_achieves_target_entropy(spark, target):
    rows = weights(spark, target_entropy=target, max_epochs=math.inf)
    assert -sum(row.weight * math.log(row.weight, 4) for row in rows) == pytest.approx(
        target, abs=1e-5
    )
    assert rows[0].weight / rows[1].weight == pytest.approx(10 ** rows[0].exponent)
    assert sum(row.quota for row in rows) == pytest.approx(10_000, abs=2)


def test_max_epochs_limits_upsampling(spark):
    rows = weights(spark, target_entropy=1.0, max_epochs=3, budget=20_000)
    assert max(row.weight * 20_000 / row.tokens for row in rows) == pytest.approx(
        3, abs=1e-4
    )
    with pytest.raises(ValueError, match="cannot be drawn"):
        weights(spark, max_epochs=3, budget=30_001)


def test_proportions_are_unchanged_when_target_entropy_is_already_met(spark):
    assert all(row.quota == row.tokens for row in weights(spark, target_entropy=0.2))


def test_every_source_fills_its_quota_and_repeats_its_documents_evenly(mixture):
    sample_counts = Counter(row.doc_id for row in mixture.documents.collect())
    for source in mixture.weights.collect():
        source_docs = [
            document for document in DOCUMENTS if document.source == source.source
        ]
        assert (
            0
            <= source.quota
            - sum(sample_counts[d.doc_id] * len(d.text.split()) for d in source_docs)
            < 19
        )
        assert {
            sample_counts[d.doc_id] - source.quota // source.tokens for d in source_docs
        } <= {0, 1}
    assert max(sample_counts.values()) > 2 and len(sample_counts) < len(DOCUMENTS)
    assert_runs_in_jvm(mixture.schedule)


def test_blocks_stay_intact_and_are_reshuffled_each_epoch(mixture):
    rows = (
        mixture.schedule.groupBy("source", "epoch", "block", "order")
        .count()
        .orderBy("order")
        .collect()
    )
    first_epoch, second_epoch = (
        {r.block: r["count"] for r in rows if (r.source, r.epoch) == ("middle", n)}
        for n in (0, 1)
    )
    assert all(
        second_epoch[block] == first_epoch[block] for block in list(second_epoch)[:-1]
    )
    assert list(second_epoch) != list(first_epoch)[: len(second_epoch)]
    assert all(
        sorted(epochs := [r.epoch for r in rows if r.source == source]) == epochs
        for source in SOURCE_SIZES
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, mixture, many_partitions):
    shuffled_df = create_documents_df(spark, DOCUMENTS[::-1]).repartition(7)
    assert_rows_equal(
        mix_sources(shuffled_df, MIXTURE_SETTINGS, tokens=length("text") / 5).schedule,
        mixture.schedule,
    )
    assert (
        not mix_sources(shuffled_df, MIXTURE_SETTINGS._replace(seed=1))
        .documents.exceptAll(mixture.documents)
        .isEmpty()
    )


def test_edge_case_rows_are_sampled_unless_they_have_no_words(spark):
    rows = mix_sources(
        create_documents_df(spark, edge_case_documents(), clashing=True),
        MixtureSettings(target_entropy=0),
    ).schedule.collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [d for d in edge_case_documents() if (d.text or "").strip()],
    )
    assert_columns_preserved(rows, "epoch", "block")
