"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles, with exact verification.

Two texts are linked if their weighted Jaccard similarity meets the threshold, and clusters are the
connected components of those links. No pair that shares an LSH band is missed, yet no bucket is expanded
into all of its pairs or collected in a single task:

1. Deduplicate identical texts.
2. Verify each bucket member against the bucket's most central member (its hub). This resolves groups of
   near duplicates of any size with one comparison per member.
3. Resolve buckets that still span multiple clusters with an exact prefix-filter join across clusters.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tillmark.llm.characters import apply_text_udf
from tillmark.llm.components import connected_components
from tillmark.llm.expressions import (
    text_key,
    text_or_empty,
    unpack_columns,
    join_findings,
)
from tillmark.llm.weighted_shingles import (
    WeightedMinHashSampler,
    IdfWeights,
    fit_idf_weights,
)
from tillmark.operators.joins import join_lookup
from tillmark.runtime import broadcast_if_small, materialize
from tillmark.sources.storage import scratch_table

# Salt the join to limit skew: a hub's comparisons are spread over up to this many tasks.
_HUB_SALT_BUCKETS = 1024
# Keeps floating-point error in weight sums from dropping pairs exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


class NearDuplicateSettings(NamedTuple):
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    With the defaults, a pair at the threshold shares at least one band with probability 0.99995. For
    ``rare_share``, see :func:`~tillmark.llm.weighted_shingles.fit_idf_weights`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rare_share: float = 0.01
    bands: int = 25
    rows: int = 5


def _filter_by_nodes(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(materialize(nodes.distinct())), "node", "left_semi"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _build_bucket_edges(
    texts: DataFrame, idf_weights: IdfWeights, sampler: WeightedMinHashSampler
) -> DataFrame:
    """Pair each ``bucket``'s ``hub`` (the member with the most collisions over all bands) with every other ``node``."""
    buckets = apply_text_udf(
        lambda text: sampler.buckets(*idf_weights.vector(text)), "array<long>", "text"
    )
    signatures = materialize(texts.select("node", buckets.alias("buckets")))
    members = signatures.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    collision_count = F.sum("others").over(Window.partitionBy("node")).alias("meetings")
    collisions = materialize(
        join_lookup(members, shared_buckets, "bucket", "node").select(
            "bucket", "node", collision_count
        )
    )
    hubs = materialize(
        collisions.groupBy("bucket").agg(
            max_by("node", struct("meetings", "node")).alias("hub")
        )
    )
    return (
        join_lookup(collisions, hubs, "bucket", "node")
        .filter("node != hub")
        .select("bucket", "hub", "node")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, idf_weights: IdfWeights, threshold: float
) -> DataFrame:
    """Filter distinct (``hub``, ``node``) ``pairs`` to those whose exact similarity meets the threshold."""
    salted = pairs.withColumn("salt", pmod(F.hash("node"), lit(_HUB_SALT_BUCKETS)))
    hub_texts = (
        salted.select("hub", "salt")
        .distinct()
        .join(texts.toDF("hub", "hub_text"), "hub")
    )
    text_pairs = salted.join(hub_texts, ["hub", "salt"]).join(texts, "node")
    similarity = apply_text_udf(idf_weights.similarity, "double", "hub_text", "text")
    return text_pairs.filter(similarity >= threshold).select("hub", "node")


def _get_prefix_shingles(
    texts: DataFrame, idf_weights: IdfWeights, threshold: float
) -> DataFrame:
    """Return the shingles that could be the rarest one a text shares with a match in another component.

    The overlap of such a pair is at most the weight of that shingle plus all more frequent ones, which
    gives the upper bound ``heaviest`` on the other text's ``total`` weight. Mostly unique texts have no
    prefix shingles.
    """
    vector = apply_text_udf(
        idf_weights.vector,
        "struct<shingle: array<long>, weight: array<double>>",
        "text",
    )
    vectors = texts.select("node", "component", vector.alias("vector")).select(
        "node", "component", "vector.*"
    )
    terms = materialize(
        vectors.withColumn(
            "total", aggregate("weight", lit(0.0), lambda acc, x: acc + x)
        )
    ).select("node", "component", "total", inline(arrays_zip("shingle", "weight")))
    cross_component_shingles = (
        terms.groupBy("shingle")
        .agg(
            count("*").alias("uses"),
            (F.min("component") < F.max("component")).alias("bridge"),
        )
        .filter("bridge")
    )
    frequency_window = (
        Window.partitionBy("node")
        .orderBy(desc("uses"), "shingle")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    max_partner_weight = col("overlap") * (1 + 1 / threshold) - col("total")
    return (
        join_lookup(
            terms,
            materialize(cross_component_shingles.drop("bridge")),
            "shingle",
            "node",
        )
        .withColumn("overlap", F.sum("weight").over(frequency_window))
        .filter(col("overlap") >= threshold * col("total"))
        .select(
            "shingle",
            "component",
            "node",
            "total",
            max_partner_weight.alias("heaviest"),
        )
    )


def _find_cross_component_pairs(
    texts: DataFrame, idf_weights: IdfWeights, threshold: float
) -> DataFrame:
    """Return candidate pairs across components, including every such pair that meets the threshold.

    Texts are first joined to per-component aggregates, so pairs within a component are never generated.
    """
    prefixes = materialize(_get_prefix_shingles(texts, idf_weights, threshold))
    partners = prefixes.toDF(
        "shingle", "other", "partner", "partner_total", "partner_heaviest"
    )
    component_bounds = partners.groupBy("shingle", "other").agg(
        F.max("partner_heaviest").alias("most")
    )
    return (
        prefixes.filter("total <= heaviest")
        .join(component_bounds, "shingle")
        .filter("component != other AND total <= most")
        .join(partners, ["shingle", "other"])
        .filter(
            "partner_total BETWEEN total AND heaviest AND total <= partner_heaviest"
        )
        .filter("total < partner_total OR node < partner")
        .selectExpr("node AS hub", "partner AS node")
        .distinct()
    )


def _find_duplicate_components(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the :func:`connected_components` of the similarity graph over materialized, distinct ``texts``."""
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    idf_weights = fit_idf_weights(texts, settings.shingle_words, settings.rare_share)
    bucket_edges = _build_bucket_edges(
        texts, idf_weights, WeightedMinHashSampler(settings.bands, settings.rows)
    )
    hub_pairs = materialize(bucket_edges.select("hub", "node").distinct())
    candidate_texts = _filter_by_nodes(
        texts, hub_pairs.select(explode(array("hub", "node")).alias("node"))
    )
    with scratch_table(candidate_texts, "candidates") as candidates:
        components = connected_components(
            _verify_pairs(hub_pairs, candidates, idf_weights, threshold)
        )
        members = _with_component(bucket_edges, components)
        mixed_buckets = (
            members.groupBy("bucket")
            .agg((F.min("component") < F.max("component")).alias("mixed"))
            .filter("mixed")
        )
        unresolved = _filter_by_nodes(
            candidates,
            join_lookup(members, materialize(mixed_buckets), "bucket", "node").select(
                "node"
            ),
        )
        pairs = materialize(
            _find_cross_component_pairs(
                _with_component(unresolved, components), idf_weights, threshold
            )
        )
        if pairs.isEmpty():
            return components
        return connected_components(
            components.union(_verify_pairs(pairs, candidates, idf_weights, threshold))
        )


def _assign_duplicate_clusters(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return packed ``docs``, with ``class_id``, ``class_size`` and ``kept`` set for rows in multi-row clusters."""
    distinct_texts = (
        docs.groupBy(text_or_empty().alias("text"))
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "text_key": text_key()})
    )
    with scratch_table(distinct_texts, "texts") as texts:
        members = _with_component(
            texts.drop("text"),
            _find_duplicate_components(texts.select("node", "text"), settings),
        )
        clusters = members.groupBy("component").agg(
            F.min("first_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            min_by(
                "text_key", struct(isnull("first_id"), "first_id", "text_key")
            ).alias("kept_text"),
        )
        duplicates = join_lookup(
            members, materialize(clusters.filter("class_size > 1")), "component", "node"
        )
        assignments = materialize(
            duplicates.selectExpr(
                "text_key", "class_id", "class_size", "text_key = kept_text AS kept"
            )
        )
    return join_findings(docs, assignments).withColumn(
        "kept", expr("if(kept, row.doc_id <=> class_id, kept)")
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add ``class_id`` (the lowest document id in the cluster), ``class_size`` and ``kept`` to every row.

    ``kept`` marks the document with that id, including its duplicate rows. Null ids sort last, and ties
    between different texts with the same id are broken by text hash. By default, a text with fewer than
    five words is a single shingle. Texts without words match only exact duplicates, and null text is
    treated as empty.
    """
    return unpack_columns(
        _assign_duplicate_clusters(docs, settings),
        class_id=coalesce("class_id", "row.doc_id"),
        class_size=coalesce("class_size", lit(1)),
        kept=coalesce("kept", lit(True)),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return exactly one unmodified row for each cluster found by :func:`cluster_near_duplicates`."""
    clustered = _assign_duplicate_clusters(docs, settings)
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    representatives = clustered.filter("kept").groupBy("text_key").agg(canonical_row)
    return unpack_columns(
        clustered.filter(isnull("kept"))
        .select("row")
        .union(representatives.select("row"))
    )
