"""Test benchmark contamination detection against a brute-force comparison of all items and windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import arrays_overlap, col, lit

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    Document,
    assert_columns_preserved,
    assert_runs_in_jvm,
    benchmark,
    replace_words,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tillmark.llm import decontamination
from tillmark.runtime import materialize, create_local_df

TEMPLATE = "Read the passage and answer the following question with care:"
BENCHMARK_ITEMS = [
    *[
        (n, generate_text(f"item {n}", n_words))
        for n, n_words in enumerate([5, 6, 15, 33, 60, 61, 150])
    ],
    *[(10 + n, f"{TEMPLATE} {generate_text(f'question {n}', 20)}") for n in range(8)],
    (20, "one two three four five " * 6),
    (21, "too short"),
    (22, None),
]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_similarity(text, item, items=BENCHMARK_ITEMS):
    doc_freqs = Counter(
        shingle for _, item_text in items for shingle in set(shingles(item_text))
    )

    def sum_weights(counts):
        return sum(
            count * max(9 - max(doc_freqs[shingle], 1).bit_length(), 1)
            for shingle, count in counts.items()
        )

    text_shingles = shingles(text)
    item_counts = Counter(shingles(item))
    windows = [
        Counter(text_shingles[i : i + item_counts.total()])
        for i in range(max(len(text_shingles) - item_counts.total(), 0) + 1)
    ]
    return (
        max(
            sum_weights(window & item_counts) / sum_weights(window | item_counts)
            for window in windows
        )
        if item_counts
        else 0
    )


@pytest.fixture(autouse=True)
def stored_steps_run_in_jvm(monkeypatch):
    def check_plan_and_materialize(df):
        assert_runs_in_jvm(df)
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", check_plan_and_materialize)


def test_contamination_matches_brute_force_reference(spark):
    passages = []
    for _, item in BENCHMARK_ITEMS[:-1]:
        words = item.split()
        passages += [
            item,
            item.upper().replace(" ", " -\n"),
            replace_words(item, len(words) // 2),
            replace_words(item, 9, 30, 70),
        ]
        passages += [
            " ".join(words[:n_words])
            for n_words in (
                len(words) * 7 // 10,
                len(words) * 86 // 100,
                len(words) - 2,
            )
        ]
    embedded = [
        f"{generate_text(n, 30)} {passage} {generate_text(-n, 20)}"
        for n, passage in enumerate(passages)
    ]
    texts = [
        *passages,
        *embedded,
        f"{BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[4][1]}",
        f"{TEMPLATE} {generate_text('other', 20)}",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        scores = {
            item_id: score
            for item_id, item in BENCHMARK_ITEMS
            if (score := best_similarity(text, item)) >= 0.8
        }
        expected.append(
            (doc_id, bool(scores), sorted(scores), max(scores.values(), default=0.0))
        )
    assert sum(0.8 <= row[3] < 0.9 for row in expected) > 20

    index = decontamination.index_benchmark(benchmark(spark, BENCHMARK_ITEMS))
    docs_df = create_documents_df(spark, map(Document, range(len(texts)), texts))
    assert_rows_equal(
        decontamination.flag_contamination(docs_df, index).drop(
            "text", "lang", "source"
        ),
        expected,
    )
    assert_runs_in_jvm(decontamination.find_contamination(docs_df, index))


def test_shingle_matches_are_capped_at_item_frequency(spark):
    def make_repetitive_text(*repeat_counts):
        return " ".join(
            f"{generate_text(f'verse {n}', 15)} {'la di da do re mi ' * count}"
            for n, count in enumerate(repeat_counts)
        )

    items = [(0, make_repetitive_text(2, 3, 1)), (1, "la di da do re mi " * 2)]
    texts = [
        make_repetitive_text(a, b, c)
        for a in (1, 2, 4)
        for b in (2, 3, 5)
        for c in (0, 1, 9)
    ]
    scores = [
        (n, best_similarity(text, item, items)) for n, item in items for text in texts
    ]
    docs_df = create_documents_df(spark, map(Document, range(len(texts)), texts))
    matches_df = decontamination.find_contamination(
        docs_df, decontamination.index_benchmark(benchmark(spark, items))
    )
    assert_rows_equal(
        matches_df.select("item_id", "similarity"),
        [(n, score) for n, score in scores if score >= 0.8],
    )


def test_finds_long_and_short_items_in_same_document(spark):
    long_item = generate_text("book", 20_000)
    short_item = generate_text("question", 25)
    index = decontamination.index_benchmark(
        benchmark(spark, [(0, long_item), (1, short_item)])
    )
    full_text = f"{generate_text('preface', 300)} {long_item} {short_item}"
    truncated_text = long_item[: len(long_item) // 2]
    matches_df = decontamination.find_contamination(
        create_documents_df(
            spark, [Document(0, full_text), Document(1, truncated_text)]
        ),
        index,
    )
    assert_rows_equal(
        matches_df.select("item_id", "start", "similarity"),
        [(0, 300, 1.0), (1, 20_300, 1.0)],
    )


def test_fingerprints_within_hamming_radius_share_a_blocking_key(spark):
    rng = random.Random(3)
    radius = decontamination.HAMMING_RADIUS
    evenly_spread_bits = [
        start + offset for start in (0, 13, 26, 39, 52) for offset in range(3)
    ]
    bit_flips = [
        rng.sample(bits, radius)
        for bits in (range(64), evenly_spread_bits)
        for _ in range(200)
    ] + [evenly_spread_bits]
    fingerprints = np.array(
        [
            (base := rng.getrandbits(64), base ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        ],
        np.uint64,
    )
    item_keys = decontamination.blocking_keys(col("item"), lit(9), radius)
    shares_key = arrays_overlap(
        item_keys, decontamination.blocking_keys(col("window"), lit(9))
    )
    rows = (
        create_local_df(
            spark, fingerprints.view(np.int64).tolist(), "item long, window long"
        )
        .select(shares_key)
        .collect()
    )
    assert [matched for (matched,) in rows] == [
        len(bits) <= radius for bits in bit_flips
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    duplicate_text = generate_text("repeated", 80)
    null_id_text = generate_text("no id", 70)
    index = decontamination.index_benchmark(
        benchmark(
            spark,
            [
                (1, duplicate_text),
                (1, duplicate_text),
                (2, duplicate_text),
                (None, null_id_text),
            ],
        )
    )
    rows = decontamination.flag_contamination(
        create_documents_df(spark, edge_case_documents(), clashing=True), index
    ).collect()
    assert_rows_equal([row[:4] for row in rows], edge_case_documents())
    matches = [(row.doc_id, row.item_ids) for row in rows if row.contaminated]
    assert_rows_equal(matches, [(7, [1, 2]), (7, [1, 2]), (None, [])])
    assert_columns_preserved(rows, "similarity")


def test_empty_benchmark_drops_no_documents(spark):
    index = decontamination.index_benchmark(benchmark(spark, []))
    assert decontamination.drop_contaminated(
        create_documents_df(spark, edge_case_documents()), index
    ).count() == len(edge_case_documents())
