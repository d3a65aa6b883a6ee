"""Tests for the corpus pipeline on synthetic, edge-case and empty input, and the built-in queries on generated data."""

import hashlib
import os
import zlib
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    Document,
    assert_columns_preserved,
    benchmark,
    replace_words,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tests.llm.plain_rules import personal_spans, secret_spans
from tillmark.llm import queries
from tillmark.llm.token_files import TokenFileReader
from tillmark.operators.joins import join_lookup
from tillmark.runtime import run_concurrently, get_shared_dir
from tillmark.sources.storage import list_entries

BENCHMARK_ITEM = generate_text("item", 30)
STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_LEADING_COLUMNS = {
    "quality_outliers": "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "benchmark_leaks": "contaminated boolean, item_ids array<bigint>, similarity double",
    "secret_findings": "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "source_mixture": "source string, epoch bigint, block bigint, order double",
    "personal_data_findings": "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    "token_round_trip": "start bigint, n_tokens bigint, ids_crc32 bigint",
    "duplicate_classes": "class_id bigint, class_size bigint, kept boolean",
    "language_predictions": "held_out boolean, lang_pred string, score double",
    "quality_scores": "held_out boolean, score double, predicted int",
    "boilerplate_removal": "source string, text string, n_lines bigint, n_removed_lines bigint",
}


def write_corpus_dir(spark, corpus_dir, documents):
    create_documents_df(spark, documents).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    benchmark(spark, [(0, BENCHMARK_ITEM)]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def token_digests(texts):
    """Return the start offset, token count and CRC32 of each text in the concatenated token stream."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts
    ]
    return [
        (start, len(ids), zlib.crc32(ids))
        for start, ids in zip(accumulate(map(len, encoded), initial=0), encoded)
    ]


def run_queries(spark, corpus_dir, names=tuple(EXPECTED_LEADING_COLUMNS)):
    def run_query(name):
        result_df = getattr(queries, name)(spark, corpus_dir)
        return result_df.dtypes, sorted(result_df.collect(), key=lambda row: row.doc_id)

    return run_concurrently(spark, {name: partial(run_query, name) for name in names})


def test_pipeline_applies_every_stage(spark, tmp_path, caplog):
    caplog.set_level("INFO", corpus_pipeline.logger.name)
    languages = ["en", "de", "fr"]
    large_source = [
        Document(n, generate_text(n, 150, languages[n % 3]), languages[n % 3], "large")
        for n in range(90)
    ]
    small_source = [
        Document(100 + n, generate_text(-n - 1, 150), source="small") for n in range(15)
    ]
    rejected_texts = [
        "404 - 500",
        small_source[0].text,
        replace_words(small_source[1].text, 70),
        f"{generate_text('host', 99)} {BENCHMARK_ITEM}",
    ]
    documents = [
        *large_source,
        *small_source,
        *(
            Document(200 + n, text, source="small")
            for n, text in enumerate(rejected_texts)
        ),
    ]
    output_dir = str(tmp_path / "tokens")
    rows = (
        corpus_pipeline.run(
            spark, write_corpus_dir(spark, tmp_path, documents), output_dir
        )
        .orderBy("start")
        .collect()
    )

    written_ids = [row.doc_id for row in rows]
    text_by_id = {document.doc_id: document.text for document in documents}
    assert written_ids == sorted(written_ids) and written_ids[-1] < 200
    assert all(written_ids.count(document.doc_id) >= 2 for document in small_source)
    assert 50 < sum(doc_id < 100 for doc_id in written_ids) < 80
    assert [row[1:] for row in rows] == token_digests(map(text_by_id.get, written_ids))
    assert TokenFileReader(spark, output_dir).size == rows[-1].start + rows[-1].n_tokens
    stage_counts = [
        record.args
        for record in caplog.records
        if record.name == corpus_pipeline.logger.name
    ]
    assert stage_counts == [
        ("language_id", 108),
        ("near_dedup", 106),
        ("decontamination", 105),
        ("mixing", len(rows)),
    ]
    assert not [
        name
        for name in list_entries(spark, get_shared_dir(spark))
        if name.startswith(tuple(STAGES))
    ]


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_input(spark, tmp_path, documents):
    docs_df = create_documents_df(spark, documents, clashing=True)
    corpus_dir = write_corpus_dir(spark, tmp_path, [])

    def run_stage(stage):
        result_df = stage(spark, docs_df, corpus_dir)
        return result_df.dtypes, result_df.collect()

    stage_results = run_concurrently(
        spark, {name: partial(run_stage, stage) for name, stage in STAGES.items()}
    )
    _, written_rows = stage_results.pop("token_output")
    for dtypes, rows in stage_results.values():
        assert dtypes == docs_df.dtypes
        assert_columns_preserved(rows)
    docs_by_stage = {
        name: [Document(*row[:4]) for row in rows]
        for name, (_, rows) in stage_results.items()
    }
    # Ignore the two texts with no natural language, which may or may not be classified as ambiguous.
    identified_docs = [
        d for d in docs_by_stage["language_id"] if d.doc_id not in (-8, 9)
    ]
    assert_rows_equal(
        identified_docs,
        [d for d in documents if d.doc_id in (None, 4, 5, 7, 2**62) and d.text],
    )
    assert_rows_equal(
        docs_by_stage["near_dedup"], {d for d in documents if d.text or d.doc_id == 1}
    )
    assert_rows_equal(docs_by_stage["decontamination"], documents)
    assert set(docs_by_stage["mixing"]) <= {
        d for d in documents if (d.text or "").strip()
    }
    assert_rows_equal(
        [d for d in docs_by_stage["mixing"] if d.source is None],
        [d for d in documents if d.doc_id == 5] * 4,
    )
    assert_rows_equal(
        [row[:1] for row in written_rows], [document[:1] for document in documents]
    )


def test_queries_handle_empty_table(spark, tmp_path):
    create_documents_df(spark, []).selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert not any(
        rows
        for _, rows in run_queries(
            spark, write_corpus_dir(spark, tmp_path, [])
        ).values()
    )


@pytest.fixture(scope="module")
def results(spark, data_root):
    return run_queries(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def texts(data_root):
    return (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize("name", EXPECTED_LEADING_COLUMNS)
def test_query_returns_expected_schema_and_one_row_per_document(results, texts, name):
    dtypes, rows = results[name]
    assert ", ".join(map(" ".join, dtypes)).startswith(
        f"doc_id bigint, {EXPECTED_LEADING_COLUMNS[name]}"
    )
    assert [row.doc_id for row in rows] == list(range(len(texts)))


@pytest.mark.parametrize(
    ("name", "rules"),
    [("secret_findings", secret_spans), ("personal_data_findings", personal_spans)],
)
def test_span_digests_match_reference_rules(results, texts, name, rules):
    for row, spans in zip(results[name][1], map(rules, texts)):
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        counts = {
            column[2:]: count
            for column, count in row.asDict().items()
            if column.startswith("n_")
        }
        assert counts == {
            kind: sum(span[0] == kind for span in spans) for kind in counts
        }


def test_token_digests_match_reference_tokenizer(results, texts):
    assert [row[1:] for row in results["token_round_trip"][1]] == token_digests(texts)


def test_results_are_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, data_root, results, monkeypatch
):
    monkeypatch.setattr(join_lookup, "__defaults__", (0, "inner"))
    monkeypatch.setattr("tillmark.runtime.BROADCAST_KEY_LIMIT", 0)
    monkeypatch.setattr("tillmark.llm.decontamination._BROADCAST_WEIGHTS", 0)
    names = [
        "quality_outliers",
        "benchmark_leaks",
        "source_mixture",
        "duplicate_classes",
        "boilerplate_removal",
    ]
    for name, (_, rows) in run_queries(spark, str(data_root / "sf0.01"), names).items():
        assert_rows_equal(rows, results[name][1])
