"""Per-customer product recommendations based on association rules.

Joining every purchased product to all of its rules produces too many rows to shuffle. Each customer's initial
candidates are therefore selected within one task from the *top-k* rules of each product. The remaining rules are
looked up only for products whose k-th rule still outranks the customer's last candidate, so results are exact.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    first,
    flatten,
    floor,
    get,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmark.operators.baskets import basket_rules
from tillmark.operators.joins import join_lookup
from tillmark.operators.ordering import rank_rows
from tillmark.runtime import materialize
from tillmark.sources.storage import scratch_table

# Stock codes for shipping charges, which appear on many invoices but are not products.
SHIPPING_CODES = ("FREIGHT", "freight")

_OWNED_PER_TASK = 200_000
# Long purchase histories are processed in chunks of this many products.
_OWNED_PER_PART = 1000
_PRODUCT_BITS = 32
_OFFER_COLUMNS = ("customer_id", "consequent", "confidence", "antecedent")

Materializer = Callable[[DataFrame], DataFrame]


def _get_rule_tier(rule_rank: Column) -> Column:
    """Bucket rule ranks into tiers of doubling size: rank 1, ranks 2-3, ranks 4-7, and so on."""
    return F.length(F.bin(rule_rank))


def _index_rules(
    rules: DataFrame, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``rules`` with a ``rule`` ID, and the products with their sorted rule IDs.

    Higher-ranked rules have lower IDs. The low bits of a rule ID encode the consequent's ``product`` ID.
    """
    stock_codes = rules.filter(col("strength") == 1).select(
        col("antecedent").alias("stock_code")
    )
    product_ids = rank_rows(stock_codes, ["stock_code"]).rows.select(
        "stock_code", col("position").cast("int").alias("product")
    )
    ranked = rank_rows(
        rules.withColumn("doubt", -col("confidence")),
        ["doubt", "consequent", "antecedent"],
    ).rows
    rule_id = shiftleft(col("position").cast("long"), _PRODUCT_BITS) + col("product")
    rules_with_ids = ranked.join(
        product_ids.toDF("consequent", "product"), "consequent"
    )
    top_rules = materializer(
        rules_with_ids.select(
            rule_id.alias("rule"), "antecedent", "consequent", "confidence"
        )
    )
    by_product = top_rules.groupBy(col("antecedent").alias("stock_code"))
    return top_rules, materializer(
        by_product.agg(sort_array(collect_list("rule")).alias("rules")).join(
            product_ids, "stock_code"
        )
    )


def _select_best_rules(rows: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Select the best rule for each of the top ``length`` products per group, excluding ``owned`` products."""
    grouped_rules = rows.groupBy(*keys).agg(
        first("owned", ignorenulls=True).alias("owned"),
        sort_array(flatten(collect_list("rules"))).alias("rules"),
    )
    consequent_ids = transform(
        "rules", lambda rule: rule.bitwiseAND(2**_PRODUCT_BITS - 1).cast("int")
    )
    candidate_ids = F.slice(array_except("targets", "owned"), 1, max(length, 0))
    best_rules = transform(
        candidate_ids,
        lambda product: col("rules")[array_position("targets", product) - 1],
    )
    return grouped_rules.withColumn("targets", consequent_ids).select(
        *keys, "owned", best_rules.alias("rules")
    )


def _select_initial_candidates(
    items: DataFrame, products: DataFrame, length: int
) -> DataFrame:
    """Return each customer's ``owned`` products that have rules, and the best of their top-k ``rules``."""
    num_partitions = max(math.ceil(items.count() / _OWNED_PER_TASK), 1)
    customer_products = (
        join_lookup(
            items, products.select("stock_code", "product"), "stock_code", "invoice_no"
        )
        .groupBy("customer_id")
        .agg(collect_set("product").alias("owned"))
        .repartition(num_partitions, "customer_id")
        .select("*", posexplode("owned").alias("place", "product"))
        .select(
            "customer_id",
            "product",
            floor(col("place") / _OWNED_PER_PART).alias("part"),
            when(col("place") % _OWNED_PER_PART == 0, col("owned")).alias("owned"),
        )
    )
    # Spark treats elements of stored arrays as nullable, which makes sorting them several times slower.
    lookup = products.select(
        "product",
        transform("rules", lambda rule: coalesce(rule, lit(0))).alias("rules"),
    )
    chunk_candidates = _select_best_rules(
        join_lookup(customer_products, lookup, "product", "customer_id"),
        ["customer_id", "part"],
        length,
    )
    return _select_best_rules(chunk_candidates, ["customer_id"], length)


def _select_best_offer_per_product(offers: DataFrame) -> DataFrame:
    best_antecedent = min_by("antecedent", struct(-col("confidence"), "antecedent"))
    return (
        offers.groupBy("customer_id", "consequent")
        .agg(F.max("confidence"), best_antecedent)
        .toDF(*_OFFER_COLUMNS)
    )


def _select_top_offers(offers: DataFrame, length: int) -> DataFrame:
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("confidence"), "consequent"
    )
    return offers.withColumn("list_position", row_number().over(rank_window)).filter(
        col("list_position") <= length
    )


def _find_products_to_expand(
    candidates: DataFrame, products: DataFrame, length: int, top_k: int
) -> DataFrame:
    """Find owned products whose remaining rules could outrank ``rule``, the last candidate of a full list.

    For a customer who owns ``n`` products, the top ``n + length - 1`` rules of each are enough to find
    ``length`` new products. This search depth is returned as ``reach``.
    """
    rule_cutoffs = (
        products.filter(size("rules") == top_k)
        .withColumn("last", array_max("rules"))
        .drop("rules")
    )
    customers = candidates.withColumns(
        {"reach": size("owned") + length - 1, "rule": get("rules", length - 1)}
    )
    owned_products = (
        customers.filter(col("reach") > top_k)
        .withColumn("product", explode("owned"))
        .drop("owned", "rules")
    )
    can_improve = col("rule").isNull() | (col("last") < col("rule"))
    return (
        join_lookup(owned_products, rule_cutoffs, "product", "customer_id")
        .filter(can_improve)
        .drop("product", "last")
    )


def _score_remaining_rules(
    search_bounds: DataFrame, rules: DataFrame, top_k: int
) -> DataFrame:
    """Return the maximum confidence per customer and consequent among rules ranked beyond ``top_k``.

    ``search_bounds`` gives the search depth (``reach``) and minimum confidence (``floor``) for each
    product to expand. Antecedents are added later: a string in this aggregate would make Spark sort
    all matching rules and spill them to disk.
    """
    tiered_rules = rules.filter(col("strength") > top_k).select(
        xxhash64("antecedent", _get_rule_tier(col("strength"))).alias("tier"),
        "consequent",
        "confidence",
    )
    tiers = sequence(_get_rule_tier(lit(top_k + 1)), _get_rule_tier(col("reach")))
    product_tiers = search_bounds.withColumn(
        "tier", explode(transform(tiers, lambda tier: xxhash64("stock_code", tier)))
    )
    matched_rules = join_lookup(
        product_tiers, tiered_rules, "tier", "customer_id"
    ).filter(col("confidence") >= coalesce("floor", lit(0)))
    return matched_rules.groupBy("customer_id", "consequent").agg(
        F.max("confidence").alias("confidence")
    )


def _with_antecedents(
    offers: DataFrame, owned_products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per offer and owned product with a rule matching the offer's consequent and confidence."""
    pairs = offers.join(
        owned_products.select("customer_id", col("stock_code").alias("antecedent")),
        "customer_id",
    )
    return pairs.join(rules, list(_OFFER_COLUMNS[1:]), "left_semi").select(
        *_OFFER_COLUMNS
    )


def product_recommendations(
    transactions: DataFrame,
    length: int = 10,
    min_baskets: int = 5,
    excluded_codes: Sequence[str] = SHIPPING_CODES,
) -> DataFrame:
    """Recommend the top ``length`` products that each customer has never bought.

    A product's ``score`` is the highest confidence among rules that recommend it from a product the customer
    owns, and ``because_of`` is that rule's antecedent. Any pair that co-occurs in at least ``min_baskets``
    baskets forms a rule. Ties are broken by ascending stock code.
    """
    lines = transactions.dropna(subset=["customer_id", "stock_code"]).filter(
        ~col("stock_code").isin(*excluded_codes)
    )
    rule_rank = row_number().over(
        Window.partitionBy("antecedent").orderBy(desc("confidence"), "consequent")
    )
    top_k = 2 * length + 5
    with ExitStack() as stack:

        def write_scratch(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(df, "recommendations"))

        items = write_scratch(lines.select("customer_id", "invoice_no", "stock_code"))
        mined_rules = basket_rules(items, min_support=0, min_baskets=min_baskets)
        rules = write_scratch(
            mined_rules.select(
                "antecedent", "consequent", "confidence", rule_rank.alias("strength")
            )
        )
        top_rules, products = _index_rules(
            rules.filter(col("strength") <= top_k), write_scratch
        )
        candidates = write_scratch(_select_initial_candidates(items, products, length))
        candidate_rules = candidates.select(
            "customer_id", explode("rules").alias("rule")
        )
        initial_offers = join_lookup(
            candidate_rules, top_rules, "rule", "customer_id"
        ).select(*_OFFER_COLUMNS)

        products_to_expand = write_scratch(
            _find_products_to_expand(candidates, products, length, top_k)
        )
        min_confidences = top_rules.select("rule", col("confidence").alias("floor"))
        search_bounds = join_lookup(
            products_to_expand, min_confidences, "rule", "stock_code", how="left"
        )
        customers = candidates.join(
            products_to_expand.select("customer_id").distinct(), "customer_id"
        )
        stock_codes = products.select("product", col("stock_code").alias("consequent"))
        owned_products = join_lookup(
            customers.withColumn("product", explode("owned")),
            stock_codes,
            "product",
            "customer_id",
        )
        extra_offers = _score_remaining_rules(search_bounds, rules, top_k).join(
            owned_products, ["customer_id", "consequent"], "left_anti"
        )

        offers = initial_offers.unionByName(
            _with_antecedents(
                _select_top_offers(extra_offers, length), products_to_expand, rules
            )
        ).repartition("customer_id")
        recommendations = _select_top_offers(
            _select_best_offer_per_product(offers), length
        ).select("customer_id", "list_position", *_OFFER_COLUMNS[1:])
        return materialize(
            recommendations.toDF(
                "customer_id", "list_position", "stock_code", "score", "because_of"
            )
        )
