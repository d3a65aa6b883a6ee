"""Association rules for products that are bought together, for cross-selling and bundling.

Infrequent products are pruned first. If few remain, each batch of baskets is encoded as one bitmap per
product, so one bitmap intersection counts a pair across the whole batch. Spark then sums the partial counts.
With many products most pairs occur only once, so per-batch aggregation would save nothing. In that case lists
of co-occurring products are shuffled by product, and infrequent pairs are dropped in the task that counts them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
)

from tillmark.functions.exact import as_decimal, ratio
from tillmark.operators.joins import join_lookup
from tillmark.operators.ordering import rank_rows
from tillmark.runtime import materialize

_BASKET_KEY = ("customer_id", "invoice_no")
_WORD_BITS = 64
_COUNTS_PER_BATCH = 100_000
_BITMAP_PRODUCTS = 1000
_ITEMS_PER_TASK = 150_000


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the baskets containing each product pair in each batch. Pairs list the lower product id first."""
    for batch in batches:
        baskets = batch.column(0)
        products, row_index = np.unique(
            baskets.flatten().to_numpy(), return_inverse=True
        )
        word_index, bit_index = np.divmod(
            baskets.value_parent_indices().to_numpy(), _WORD_BITS
        )
        bitmaps = np.zeros((len(products), len(baskets) // _WORD_BITS + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (row_index, word_index),
            np.uint64(1) << bit_index.astype(np.uint64),
        )

        buffer, num_buffered = [], 0
        for index, bitmap in enumerate(bitmaps):
            nonzero_words = np.flatnonzero(bitmap)
            counts = np.bitwise_count(
                bitmaps[index + 1 :, nonzero_words] & bitmap[nonzero_words]
            ).sum(1, np.int64)
            paired_products = products[index + 1 :][counts > 0]
            buffer.append(
                [
                    np.full_like(paired_products, products[index]),
                    paired_products,
                    counts[counts > 0],
                ]
            )
            num_buffered += len(paired_products)
            if num_buffered >= _COUNTS_PER_BATCH or index == len(products) - 1:
                yield pa.record_batch(
                    list(np.hstack(buffer)), names=["one", "other", "baskets"]
                )
                buffer, num_buffered = [], 0


def _count_pairs_by_bitmap(baskets: DataFrame) -> DataFrame:
    partial_counts = baskets.mapInArrow(
        _count_cooccurrences, "one long, other long, baskets long"
    )
    return partial_counts.groupBy("one", "other").agg(
        F.sum("baskets").alias("pair_baskets")
    )


def _count_pairs_by_product(baskets: DataFrame, num_items: int) -> DataFrame:
    """Count pairs partitioned by their lower id. That is the rarer product, which avoids skew from best sellers."""
    return (
        baskets.select("products", posexplode("products").alias("place", "one"))
        .filter(col("place") + 1 < size("products"))
        .select(
            "one",
            F.slice("products", col("place") + 2, size("products")).alias("partners"),
        )
        .repartition(math.ceil(num_items / _ITEMS_PER_TASK), "one")
        .select("one", explode("partners").alias("other"))
        .groupBy("one", "other")
        .agg(count("*").alias("pair_baskets"))
    )


def basket_rules(
    transactions: DataFrame, min_support: float = 0.005, min_baskets: int = 2
) -> DataFrame:
    """Compute support, confidence and lift for every frequent ordered pair of products.

    A basket is the set of products on one customer's invoice. A pair must appear in at least a
    ``min_support`` fraction of all baskets and in at least ``min_baskets`` baskets.
    """
    items = transactions.select(*_BASKET_KEY, "stock_code").dropna()
    counts = materialize(
        items.groupBy(*_BASKET_KEY)
        .agg(collect_set("stock_code").alias("codes"))
        .select(
            explode(array_append("codes", lit(None).cast("string"))).alias("stock_code")
        )
        .groupBy("stock_code")
        .agg(count("*").alias("baskets"))
    )
    is_grand_total = col("stock_code").isNull()
    num_baskets = sum(row.baskets for row in counts.filter(is_grand_total).collect())
    min_count = max(min_baskets, math.ceil(as_decimal(min_support) * num_baskets))
    ranking = rank_rows(
        counts.filter(~is_grand_total & (col("baskets") >= min_count)),
        ["baskets", "stock_code"],
    )
    frequent_products = ranking.rows.select(
        "stock_code", "baskets", col("position").cast("int").alias("product")
    )

    # Basket size is bounded by the number of frequent products, however many lines an invoice has.
    baskets = (
        join_lookup(items, frequent_products, "stock_code", spread_by="invoice_no")
        .groupBy(*_BASKET_KEY)
        .agg(sort_array(collect_set("product")).alias("products"))
        .filter(size("products") > 1)
        .select("products")
    )
    if ranking.size <= _BITMAP_PRODUCTS:
        pairs = _count_pairs_by_bitmap(baskets)
    else:
        pairs = _count_pairs_by_product(
            baskets, frequent_products.agg(F.sum("baskets")).first()[0]
        )
    ordered_pairs = stack(lit(2), "one", "other", "other", "one").alias(
        "antecedent_id", "consequent_id"
    )
    rules = pairs.filter(col("pair_baskets") >= min_count).select(
        ordered_pairs, "pair_baskets"
    )
    for side in ("antecedent", "consequent"):
        rules = rules.join(
            frequent_products.toDF(side, f"{side}_baskets", f"{side}_id"), f"{side}_id"
        )
    confidence = ratio("pair_baskets", "antecedent_baskets")
    return rules.select(
        "antecedent",
        "consequent",
        "pair_baskets",
        ratio("pair_baskets", lit(num_baskets)).alias("support"),
        confidence.alias("confidence"),
        (confidence * num_baskets / col("consequent_baskets")).alias("lift"),
    )
