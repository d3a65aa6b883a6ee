"""Product categories learned from free-text descriptions, and each customer's category preferences.

Product names are short, so two products in one category often share no words. Latent semantic analysis
(Deerwester et al., 1990) addresses this: words that occur in similar contexts load on the same principal
axes. Products are clustered on those axes, and each theme is labelled with its most representative words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillmark.functions.exact import ratio
from tillmark.models.geometry import sum_over_blocks, sample_landmarks
from tillmark.models.kmeans import fit_kmeans
from tillmark.operators.joins import join_lookup
from tillmark.runtime import materialize
from tillmark.sources.partitioning import partitioned_by

# Fallback for products with no words in the vocabulary.
NO_THEME, NO_THEME_LABEL = -1, "uncategorised"

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"
_LANDMARKS = 1024
_LABEL_WORDS = 3
# Oversampling makes the leading axes converge in fewer iterations.
_OVERSAMPLING_AXES = 12
_CONVERGENCE_TOLERANCE = 0.002
# Each word's loadings take a few hundred bytes.
_MAX_BROADCAST_WORDS = 100_000


def product_words(transactions: DataFrame) -> DataFrame:
    """Return the words that appear in at least half of each product's lines with a description.

    This threshold filters out typos and ad hoc notes, regardless of their length.
    """
    words = array_distinct(
        regexp_extract_all(lower("description"), lit(_WORD_PATTERN), 0)
    )
    # Append a null sentinel so the same aggregation also counts the lines that have a description.
    words_with_sentinel = when(size("words") > 0, array_append("words", None))
    word_counts = (
        transactions.filter(col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .count()
        .withColumn("words", words)
        .select("stock_code", "count", explode(words_with_sentinel).alias("word"))
        .groupBy("stock_code", "word")
        .agg(F.sum("count").alias("lines"))
        .transform(materialize)
    )
    line_counts = word_counts.filter(col("word").isNull()).select(
        "stock_code", col("lines").alias("described")
    )
    return (
        word_counts.filter(col("word").isNotNull())
        .join(line_counts, "stock_code")
        .filter(2 * col("lines") >= col("described"))
        .select("stock_code", "word")
    )


def _sum_loadings(num_axes: int, window: str = "") -> Column:
    return expr(
        f"array({', '.join(f'sum(loadings[{axis}]) {window}' for axis in range(num_axes))})"
    ).alias("loadings")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Right-multiply each vector in ``vector_col`` by ``matrix``."""

    def multiply(rows: pa.Array) -> pa.Array:
        return pa.array(list(_to_matrix(rows) @ matrix))

    return arrow_udf(multiply, "array<double>")(vector_col)


def _run_subspace_iteration(
    tokens: DataFrame, loadings: DataFrame, num_products: int, num_axes: int
) -> tuple[DataFrame, np.ndarray]:
    """Run one subspace iteration and return the new loadings and the eigenvalue estimates, largest first.

    Summing loadings by product and then by word multiplies them by the word correlation matrix without
    materializing it. Only the Gram matrix of the axes is collected, to re-orthonormalize them.
    """
    token_loadings = join_lookup(
        tokens, loadings, "word", "stock_code", _MAX_BROADCAST_WORDS
    )
    propagated = materialize(
        token_loadings.select(
            "word", "share", _sum_loadings(num_axes, "OVER (PARTITION BY stock_code)")
        )
        .groupBy("word", "share")
        .agg(_sum_loadings(num_axes))
        .join(loadings.select("word", col("loadings").alias("earlier")), "word")
        .withColumn(
            "raw",
            expr(
                f"transform(loadings, total -> total / {num_products}) || array(share)"
            ),
        )
        .withColumn("raw", expr("transform(raw, value -> value / share / (1 - share))"))
    )

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        share = batch["share"].to_numpy()
        stacked = np.hstack([_to_matrix(batch["raw"]), _to_matrix(batch["earlier"])])
        return stacked.T * share * (1 - share) @ stacked

    gram = sum_over_blocks(
        propagated, compute_batch_gram, (2 * num_axes + 1, 2 * num_axes + 1)
    )
    centring = np.vstack([np.eye(num_axes), -gram[num_axes, num_axes + 1 :]])
    squared_eigenvalues, eigenvectors = np.linalg.eigh(
        centring.T @ gram[: num_axes + 1, : num_axes + 1] @ centring
    )
    nonzero_axes = np.flatnonzero(
        squared_eigenvalues > 1e-10 * squared_eigenvalues.max()
    )[::-1]
    eigenvalues = np.sqrt(squared_eigenvalues[nonzero_axes])
    orthonormal = _multiply_by_matrix(
        "raw", centring @ eigenvectors[:, nonzero_axes] / eigenvalues
    )
    return (
        propagated.select("word", "share", orthonormal.alias("loadings")),
        eigenvalues,
    )


def _fit_word_loadings(
    tokens: DataFrame,
    vocabulary: DataFrame,
    num_products: int,
    num_axes: int,
    seed: int,
) -> tuple[DataFrame, int]:
    """Return word ``loadings`` on the correlation matrix's principal axes, and the axis count (up to ``num_axes``)."""
    eigenvalues = np.zeros(num_axes + _OVERSAMPLING_AXES)
    initial = array(
        *[
            xxhash64("word", lit(axis), lit(seed)) / 2.0**63
            for axis in range(len(eigenvalues))
        ]
    )
    loadings, eigenvalues = _run_subspace_iteration(
        tokens,
        vocabulary.withColumn("loadings", initial),
        num_products,
        len(eigenvalues),
    )
    explained_variance = 0.0
    while True:
        loadings, eigenvalues = _run_subspace_iteration(
            tokens, loadings, num_products, len(eigenvalues)
        )
        prev_variance = explained_variance
        explained_variance = eigenvalues[:num_axes].sum()
        if explained_variance <= prev_variance * (1 + _CONVERGENCE_TOLERANCE):
            return loadings, min(num_axes, len(eigenvalues))


def _cluster_products(
    tokens: DataFrame, loadings: DataFrame, num_axes: int, themes: int, seed: int
) -> DataFrame:
    """Cluster products with k-means on the L2-normalized sum of their word loadings."""
    axis_cols = [f"axis_{index}" for index in range(num_axes)]
    norm = sqrt(sum(col(axis) * col(axis) for axis in axis_cols))
    points = materialize(
        join_lookup(tokens, loadings, "word", "stock_code", _MAX_BROADCAST_WORDS)
        .groupBy("stock_code")
        .agg(
            *[
                F.round(F.sum(col("loadings")[index]), 9).alias(axis)
                for index, axis in enumerate(axis_cols)
            ]
        )
        .withColumns(
            {axis: coalesce(try_divide(axis, norm), lit(0.0)) for axis in axis_cols}
        )
    )
    landmarks = sample_landmarks(points, axis_cols, _LANDMARKS, seed, key="stock_code")
    (fit,) = fit_kmeans(
        points, axis_cols, landmarks, [min(themes, len(landmarks))], seed=seed
    )
    return fit.assign(points).select("stock_code", "cluster")


def _name_themes(tokens: DataFrame, clustered: DataFrame) -> DataFrame:
    """Label each cluster with words frequent in it and rare elsewhere, and assign theme ids in label order."""
    typicality = (
        col("count") * col("count") / F.sum("count").over(Window.partitionBy("word"))
    )
    word_rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("typicality"), "word")
    )
    return (
        tokens.join(clustered, "stock_code")
        .groupBy("cluster", "word")
        .count()
        .withColumn("typicality", typicality)
        .withColumn("place", word_rank)
        .filter(col("place") <= _LABEL_WORDS)
        .groupBy("cluster")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "word")))["word"], ", "
            ).alias("theme_label")
        )
        .withColumn(
            "theme", row_number().over(Window.orderBy("theme_label", "cluster")) - 1
        )
    )


def product_themes(
    transactions: DataFrame,
    themes: int = 8,
    max_word_share: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Return one row per product with its ``theme`` and a descriptive ``theme_label``.

    Vocabulary words must occur in at least two product names, but not in all or more than ``max_word_share`` of them.
    """
    products = transactions.select("stock_code").dropna().distinct()
    defaults = {"theme": NO_THEME, "theme_label": NO_THEME_LABEL}
    words = materialize(product_words(transactions))
    num_named_products = words.select("stock_code").distinct().count()
    is_informative = col("count").between(
        2, min(max_word_share * num_named_products, num_named_products - 1)
    )
    share = (col("count") / num_named_products).alias("share")
    vocabulary = materialize(
        words.groupBy("word").count().filter(is_informative).select("word", share)
    )
    if vocabulary.isEmpty():
        return products.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
    tokens = materialize(
        join_lookup(words, vocabulary.select("word"), "word", "stock_code")
    )
    with partitioned_by(tokens, "stock_code") as partitioned_tokens:
        loadings, num_axes = _fit_word_loadings(
            partitioned_tokens, vocabulary, num_named_products, themes, seed
        )
    clustered = _cluster_products(tokens, loadings, num_axes, themes, seed)
    labelled = clustered.join(broadcast(_name_themes(tokens, clustered)), "cluster")
    return (
        products.join(labelled, "stock_code", "left")
        .select("stock_code", *defaults)
        .fillna(defaults)
    )


def theme_preferences(transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute line count, revenue, revenue share and preference rank (1 is the favourite) per customer and theme.

    Uncategorised products count towards the revenue shares but are not ranked.
    """
    customer_window = Window.partitionBy("customer_id")
    has_theme = col("theme") != NO_THEME
    rank = row_number().over(
        customer_window.orderBy(~has_theme, desc("revenue"), "theme")
    )
    return (
        join_lookup(transactions, catalogue, "stock_code", spread_by="invoice_no")
        .groupBy("customer_id", "theme", "theme_label")
        .agg(count("*").alias("lines"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "revenue_share", ratio("revenue", F.sum("revenue").over(customer_window))
        )
        .withColumn("preference_rank", when(has_theme, rank))
    )


def with_theme_preferences(customers: DataFrame, preferences: DataFrame) -> DataFrame:
    """Add each customer's favourite theme, its share of their revenue and the number of themes they bought."""
    favourites = (
        preferences.filter(col("theme") != NO_THEME)
        .groupBy("customer_id")
        .agg(
            min_by("theme", "preference_rank").alias("favourite_theme"),
            min_by("theme_label", "preference_rank").alias("favourite_theme_label"),
            F.max("revenue_share").alias("favourite_theme_share"),
            count("*").alias("themes_bought"),
        )
    )
    return customers.join(favourites, "customer_id", "left").fillna(
        {"themes_bought": 0}
    )
