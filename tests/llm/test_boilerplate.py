"""Test cross-site boilerplate removal against exact per-line site counts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    Document,
    assert_columns_preserved,
    assert_runs_in_jvm,
    create_documents_df,
    edge_case_documents,
)
from tillmark.llm import boilerplate


def reference_remove_boilerplate(documents, min_sites):
    sites_by_line = defaultdict(set)
    for document in documents:
        for line in filter(None, map(str.strip, (document.text or "").split("\n"))):
            sites_by_line[line].add(document.source)
    for doc_id, text, *_ in documents:
        lines = text.split("\n") if text else []
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_crawl_documents(n_sites):
    """Yield one document per site, such that line ``n`` appears on ``n`` sites with varying whitespace."""
    rng = random.Random(0)
    site_counts = sorted(
        {*range(1, 12), *range(n_sites // 2 - 4, n_sites // 2 + 4), n_sites}
    )
    for site in range(n_sites):
        lines = [
            f"{rng.choice(['', ' '])}line {n}{rng.choice(['', '\r'])}"
            for n in site_counts
            if site < n
        ]
        yield Document(
            site,
            "\n".join([*lines, "", f"own {site}", " ", lines[0]]),
            source=f"site {site}",
        )


@pytest.mark.parametrize(("sites", "min_sites"), [(30, 5), (3000, 1500)])
def test_removal_matches_exact_count_reference(spark, sites, min_sites):
    documents = [
        *make_crawl_documents(sites),
        *[Document(-1, "one site's refrain\nline 4", source="site 0")] * 500,
    ]
    cleaned_df = boilerplate.remove_boilerplate(
        create_documents_df(spark, documents), min_sites
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed_lines"),
        reference_remove_boilerplate(documents, min_sites),
    )
    assert_runs_in_jvm(cleaned_df)


def test_merged_sketches_use_exact_counts_only_near_threshold(spark):
    docs_df = create_documents_df(spark, make_crawl_documents(30))
    partial_sketches = [
        boilerplate.build_line_sketches(docs_df.filter(col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    result_df = boilerplate.find_boilerplate_lines(
        docs_df, sketches=boilerplate.merge_sketches(*partial_sketches)
    )
    assert_rows_equal(
        result_df.drop("line"),
        [(n_sites, n_sites <= 7) for n_sites in [*range(5, 19), 30]],
    )


def test_preserves_edge_case_rows(spark):
    documents = [
        *edge_case_documents(),
        Document(None, "Footer", source=None),
        Document(7, "Footer\nstays"),
    ]
    rows = boilerplate.remove_boilerplate(
        create_documents_df(spark, documents, clashing=True), min_sites=2
    ).collect()
    assert_rows_equal(
        [(r.doc_id, r.text, r.n_lines, r.n_removed_lines) for r in rows],
        reference_remove_boilerplate(documents, 2),
    )
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert boilerplate.remove_boilerplate(create_documents_df(spark, [])).isEmpty()
