"""Tests for secret and PII scanning. All credentials, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    Document,
    assert_columns_preserved,
    assert_runs_in_jvm,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tests.llm.plain_rules import personal_spans, secret_spans
from tillmark.errors import InsufficientTrainingDataError
from tillmark.llm import examples, personal_data, secret_scan
from tillmark.llm.convnet import ConvNet, window

SECRET_FRAGMENTS = 'Token|api_key|PASSWD|to\N{KELVIN SIGN}en|ſecret| = |:|"|AKIA|ABC123XYZ|0123abcd|f| |🙂|.'.split(
    "|"
)
PII_FRAGMENTS = (
    "4111 1111-1111 1111|+1 (202) |555|10.0.|0000256|7|.|-| |a@b|.c|_|é|🙂".split("|")
)


def make_fuzz_documents(fragments, count):
    rng = random.Random(0)
    return [
        Document(100 + n, "".join(rng.choices(fragments, k=40))) for n in range(count)
    ]


def recall_and_false_positive_rate(rows, get_findings):
    """Return the fraction of labelled spans fully detected and the fraction of negative examples with a finding."""
    covered = [
        set(range(span.start, span.end))
        <= {
            pos
            for finding in get_findings(row, True)
            for pos in range(finding.start, finding.end)
        }
        for row in rows
        for span in row.spans
    ]
    return np.mean(covered), np.mean(
        [bool(get_findings(row, False)) for row in rows if not row.spans]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark,
        [
            Document(n, generate_text(n, 100, lang))
            for n, lang in enumerate(["en", "de", "fr", "es"])
        ],
    )


@pytest.fixture(scope="module")
def secret_model(corpus):
    return secret_scan.fit_secret_model(
        examples.generate_synthetic_examples(corpus, examples.SECRET_TEMPLATES)
    )


@pytest.fixture(scope="module")
def personal_model(corpus):
    return personal_data.fit_personal_data_model(
        examples.generate_synthetic_examples(corpus, examples.PII_TEMPLATES)
    )


def test_base_secret_spans_match_reference_rules_on_edge_cases(spark, secret_model):
    documents = [
        *edge_case_documents(),
        *make_fuzz_documents(SECRET_FRAGMENTS, 1500),
        Document(10, "secret=" + "a1" * 100_000),
    ]
    rows = secret_scan.scan_secrets(
        create_documents_df(spark, documents, clashing=True), secret_model
    ).collect()
    expected = [(d.doc_id, secret_spans(d.text or "")) for d in documents]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_rows_equal(
        [
            (row.doc_id, [span[:3] for span in row.secrets if span.kind != "learned"])
            for row in rows
        ],
        expected,
    )
    assert_columns_preserved(rows)


def test_secret_model_detects_unseen_secrets_with_few_false_positives(
    corpus, secret_model
):
    holdout_df = examples.generate_synthetic_examples(
        corpus, examples.SECRET_TEMPLATES, 2000, seed=1
    )
    recall, false_positive_rate = recall_and_false_positive_rate(
        secret_scan.scan_secrets(holdout_df, secret_model).collect(),
        lambda row, include_base: [
            span for span in row.secrets if include_base or span.kind == "learned"
        ],
    )
    assert recall > 0.96 and false_positive_rate < 0.02


def test_identical_candidates_are_classified_by_context(spark, secret_model):
    candidate = "3f2b8c1e-9a47-4d05-b6e2-71c0d94a5f38"
    texts = [
        f"Set private_key: {candidate} and restart.",
        f"See request id {candidate} for details.",
    ]
    docs_df = create_documents_df(spark, map(Document, (0, 1), texts))
    rows = secret_scan.scan_secrets(docs_df, secret_model).orderBy("doc_id").collect()
    assert [
        [row.text[span.start : span.end] for span in row.secrets] for row in rows
    ] == [[candidate], []]


def test_gradients_match_finite_differences_and_batched_windows_are_independent():
    rng = np.random.default_rng(0)
    network = ConvNet(
        *[
            weights + rng.normal(0, 0.01, weights.shape)
            for weights in ConvNet.initial(rng)
        ]
    )
    windows = [window("key = abc123XYZ, then é", 6, 15), window("x", 0, 1)]
    margins, compute_gradients = network.run(windows)
    assert margins == pytest.approx([network.margins([w])[0] for w in windows])
    for layer, gradient in zip(network._fields, compute_gradients(np.ones(2))):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed_margins = network._replace(
            **{layer: getattr(network, layer) + delta}
        ).margins(windows)
        assert (perturbed_margins - margins).sum() == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_base_pii_spans_match_reference_rules_on_edge_cases(spark, personal_model):
    long_texts = [
        "1" * 100_000,
        "1 " * 50_000,
        "a" * 30_000 + " @",
        "a@b" + ".c" * 20_000,
        "é 10.0.0.1 " * 5000,
    ]
    documents = [
        *edge_case_documents(),
        *make_fuzz_documents(PII_FRAGMENTS, 400),
        *map(Document, range(10, 15), long_texts),
    ]
    result_df = personal_data.redact_personal_data(
        create_documents_df(spark, documents, clashing=True), personal_model
    )
    rows = result_df.collect()
    expected = [(d.doc_id, sorted(personal_spans(d.text or ""))) for d in documents]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_rows_equal(
        [
            (row.doc_id, sorted(span[:3] for span in row.personal_data if span.base))
            for row in rows
        ],
        expected,
    )
    for row in rows:
        redacted_positions = {
            pos for span in row.personal_data for pos in range(span.start, span.end)
        }
        remaining_text = row.text and "".join(
            char for pos, char in enumerate(row.text) if pos not in redacted_positions
        )
        assert (
            row.redacted and re.sub(r"\[[A-Z]+]", "", row.redacted)
        ) == remaining_text
    assert_columns_preserved(rows)
    assert_runs_in_jvm(result_df)


def test_pii_model_detects_unseen_pii_with_few_false_positives(corpus, personal_model):
    holdout_df = examples.generate_synthetic_examples(
        corpus, examples.PII_TEMPLATES, 2000, seed=1
    )
    recall, false_positive_rate = recall_and_false_positive_rate(
        personal_data.redact_personal_data(holdout_df, personal_model).collect(),
        lambda row, include_base: [
            span for span in row.personal_data if include_base or not span.base
        ],
    )
    assert recall > 0.97 and false_positive_rate < 0.02


def test_redacts_pii_in_handwritten_examples(spark, personal_model):
    cases = {
        "Écris à jo [at] mail [dot] example 🙂 or call 202-555-0143.": "Écris à [EMAIL] 🙂 or call [PHONE].",
        "SSN 987654321 is not order 987654321.": "SSN [SSN] is not order 987654321.",
        "+1 (202) 555-0143 4111111111111111 192.0.2.7": "[PHONE] [CARD] [IP]",
        (
            pii_free_text := "On 2021-03-04 we sold 1 250 000 units at 3.14159 each."
        ): pii_free_text,
    }
    docs_df = create_documents_df(spark, [Document(0, text) for text in cases])
    assert_rows_equal(
        personal_data.redact_personal_data(docs_df, personal_model).select(
            "text", "redacted"
        ),
        cases.items(),
    )


@pytest.mark.parametrize(
    "fit", [secret_scan.fit_secret_model, personal_data.fit_personal_data_model]
)
def test_fit_rejects_single_class_training_data(corpus, fit):
    with pytest.raises(InsufficientTrainingDataError):
        fit(
            examples.generate_synthetic_examples(
                corpus, {"harmless": ["order {digit 16}"]}, 50
            )
        )
