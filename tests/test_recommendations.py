"""Tests that recommendations stay exact without shuffling most candidates and pairs. All baskets are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.comparing import assert_rows_equal
from tillmark.operators import baskets, recommendations
from tillmark.runtime import create_local_df

ITEMS_SCHEMA = "customer_id long, invoice_no string, stock_code string"


def reference_recommendations(items, top_n, min_baskets):
    codes_by_customer = defaultdict(set)
    codes_by_basket = defaultdict(set)
    for customer, invoice, code in items:
        codes_by_customer[customer].add(code)
        if invoice is not None:
            codes_by_basket[customer, invoice].add(code)
    item_counts = Counter(
        code for basket in codes_by_basket.values() for code in basket
    )
    pair_counts = Counter(
        pair for basket in codes_by_basket.values() for pair in permutations(basket, 2)
    )
    rules = sorted(
        (-n / item_counts[antecedent], consequent, antecedent)
        for (antecedent, consequent), n in pair_counts.items()
        if n >= min_baskets
    )
    for customer, codes in codes_by_customer.items():
        candidates = {}
        for neg_confidence, consequent, antecedent in rules:
            if antecedent in codes and consequent not in codes:
                candidates.setdefault(
                    consequent, (consequent, -neg_confidence, antecedent)
                )
        yield from (
            (customer, rank, *candidate)
            for rank, candidate in enumerate(list(candidates.values())[:top_n], 1)
        )


@pytest.mark.parametrize("length", [1, 10])
def test_recommendations_match_brute_force_for_short_and_long_histories(
    spark, monkeypatch, length
):
    monkeypatch.setattr(recommendations, "_OWNED_PER_PART", 7)
    monkeypatch.setattr(baskets, "_BITMAP_PRODUCTS", 10)
    rng = random.Random(3)
    codes = [f"P{index}" for index in range(70)]
    items = [
        (int(60 * sample**3), str(invoice), code)
        for invoice, sample in enumerate(rng.random() for _ in range(400))
        for code in rng.choices(
            codes, [1 / (rank + 3) for rank in range(70)], k=rng.randint(1, 20)
        )
    ]
    actual = recommendations.product_recommendations(
        create_local_df(spark, items, ITEMS_SCHEMA), length, min_baskets=2
    )
    assert_rows_equal(actual, reference_recommendations(items, length, 2))


def test_large_catalogue_pairs_are_counted_without_bitmaps(spark, capsys):
    items = [
        (1, f"{pair}-{repeat}", f"{pair}{suffix}")
        for pair in range(600)
        for repeat in range(2)
        for suffix in "ab"
    ]
    rules = baskets.basket_rules(
        create_local_df(spark, items, ITEMS_SCHEMA), min_support=0
    )
    rules.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    expected = [
        (f"{pair}{antecedent}", f"{pair}{consequent}", 2)
        for pair in range(600)
        for antecedent, consequent in ("ab", "ba")
    ]
    assert_rows_equal(
        rules.select("antecedent", "consequent", "pair_baskets"), expected
    )
