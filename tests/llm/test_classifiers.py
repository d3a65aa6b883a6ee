"""Test the language and quality classifiers on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    Document,
    assert_columns_preserved,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tillmark.llm import language, quality, queries
from tillmark.llm.boosting import fit_boosted_trees
from tillmark.llm.training import (
    Calibration,
    bounded_sample,
    compute_recall_threshold,
    sigmoid,
)
from tillmark.runtime import create_local_df

LANGUAGES = sorted(SYLLABLES)
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:30] * 20,
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def write_corpus_dir(spark, data_dir, documents, labels=()):
    create_documents_df(spark, documents).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def make_multilingual_documents(count):
    return [
        Document(n, generate_text(n, 4 + n % 70, LANGUAGES[n % 4]), LANGUAGES[n % 4])
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    return language.fit_language_model(
        create_documents_df(spark, make_multilingual_documents(300))
    )


def test_predicts_language_despite_incorrect_held_out_labels(spark, tmp_path):
    documents = [
        d._replace(lang="xx") if is_held_out(d.doc_id) else d
        for d in make_multilingual_documents(400)
    ]
    rows = queries.language_predictions(
        spark, write_corpus_dir(spark, tmp_path, documents)
    ).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (d.doc_id, is_held_out(d.doc_id), d.lang)
            for d in make_multilingual_documents(400)
        ],
    )
    assert all(0.5 < row.score <= 1 and row.accepted for row in rows)


@pytest.mark.parametrize("languages", [3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_correct_bit_errors(languages):
    codewords = language.build_codewords(languages)
    min_distance = min(
        (codewords[a] != codewords[b]).sum() for a in range(languages) for b in range(a)
    )
    assert (
        min_distance >= 0.28 * codewords.shape[1]
        and (abs(codewords.sum(axis=0)) < languages).all()
    )
    model = language.LanguageModel([], codewords, np.zeros(0), np.ones(codewords.shape))
    noise = np.where(np.arange(codewords.shape[1]) < (min_distance - 1) // 2, -3, 3)
    assert [model.decode(codeword * noise).argmax() for codeword in codewords] == list(
        range(languages)
    )


def test_decode_downweights_bits_with_low_accuracy_for_a_language():
    codewords = language.build_codewords(3)
    margins = np.array([2.0, 2.0, 2.0])
    accuracy = np.ones(codewords.shape)
    assert (
        np.ptp(
            language.LanguageModel([], codewords, np.zeros(0), accuracy).decode(
                margins
            )[:2]
        )
        < 1e-12
    )
    accuracy[1, codewords[1] < 0] = 0.5
    assert (
        language.LanguageModel([], codewords, np.zeros(0), accuracy)
        .decode(margins)
        .argmax()
        == 1
    )


def test_uses_full_text_and_flags_evenly_mixed_languages_as_ambiguous(
    spark, language_model
):
    mixed_docs = [
        Document(n, f"{generate_text(1, 2000 - n, 'de')} {generate_text(2, n, 'es')}")
        for n in range(100, 2000, 25)
    ]
    rows = (
        language.identify_languages(
            create_documents_df(spark, mixed_docs), language_model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (rows[0].lang_pred, rows[-1].lang_pred) == ("de", "es")
    ambiguous_ids = [row.doc_id for row in rows if row.ambiguous and not row.accepted]
    assert ambiguous_ids and 600 < min(ambiguous_ids) and max(ambiguous_ids) < 1400


def test_assigns_language_to_all_edge_case_rows(spark, language_model):
    rows = language.identify_languages(
        create_documents_df(spark, edge_case_documents(), clashing=True), language_model
    ).collect()
    assert_rows_equal([row[:4] for row in rows], edge_case_documents())
    for row in rows:
        assert row.lang_pred in (
            LANGUAGES if any(map(str.isalpha, row.text or "")) else ["und"]
        )
    assert_columns_preserved(rows, "score")


@pytest.mark.parametrize(
    ("lang", "verdict"), [("de", ("de", 1.0, True)), (None, ("und", 0.0, True))]
)
def test_model_with_at_most_one_language_accepts_text_with_letters(
    spark, lang, verdict
):
    docs_df = create_documents_df(spark, [Document(1, "Some text", lang)])
    result_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    )
    assert_rows_equal(result_df.select("lang_pred", "score", "accepted"), [verdict])


def test_predicts_quality_despite_incorrect_held_out_labels(spark, tmp_path):
    true_labels = {n: random.Random(n).random() < 0.7 for n in range(600)}
    documents = [
        Document(
            n,
            (str if true_labels[n] else TEXT_CORRUPTIONS[n % 3])(
                generate_text(n, 30 + n % 99)
            ),
        )
        for n in true_labels
    ]
    labels = [(n, int(true_labels[n] != is_held_out(n))) for n in range(400)] + [
        (None, 1),
        (5, None),
        (10**6, 0),
    ]
    rows = queries.quality_scores(
        spark, write_corpus_dir(spark, tmp_path, documents, labels * 2)
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(n, is_held_out(n)) for n in true_labels]
    )
    assert all(
        row.predicted == (row.score >= 0.5) == true_labels[row.doc_id]
        for row in rows
        if row.held_out
    )
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in rows]) > 0.99


def test_scores_edge_case_rows_without_labels(spark):
    features_df = create_documents_df(
        spark, edge_case_documents(), clashing=True
    ).withColumn("profile", quality.extract_text_features())
    model = quality.fit_quality_model(
        features_df, create_local_df(spark, [], "doc_id long, quality int")
    )
    assert_rows_equal(
        features_df.select("doc_id", quality.quality_score(model)),
        [(d.doc_id, 0.5) for d in edge_case_documents()],
    )
    assert all(
        np.isfinite(row.profile).all()
        for row in features_df.select("profile").collect()
    )


def test_boosted_trees_learn_feature_interaction_and_sql_matches_numpy(spark):
    points = np.random.default_rng(0).normal(size=(5000, 4))
    labels = np.hypot(points[:, 0], points[:, 1]) < 1.2
    model = fit_boosted_trees(points[500:], labels[500:])
    margins = model.margins(points[:500])
    assert np.mean((margins > 0) == labels[:500]) > 0.97
    features_df = create_local_df(
        spark, zip(points[:500].tolist()), "features array<double>"
    )
    assert_rows_equal(
        features_df.select(model.margin_column(col("features"))), zip(margins.tolist())
    )


def test_calibration_recovers_probabilities_and_threshold_meets_target_recall():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 5, 40_000)
    labels = rng.random(len(margins)) < sigmoid(0.4 * margins - 1)
    calibration = Calibration.fit(margins, labels)
    assert calibration == pytest.approx((0.4, -1), abs=0.03)
    validation_probs, test_probs = np.array_split(
        calibration.probability(margins[labels]), 2
    )
    assert np.mean(
        test_probs >= compute_recall_threshold(validation_probs, 0.95)
    ) == pytest.approx(0.95, abs=0.01)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=n_partitions), 100).collect()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and 70 < len(samples[0]) <= 100
