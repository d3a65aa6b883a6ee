"""Detect benchmark contamination in documents, using SimHash over sliding windows of each item's size.

Texts are compared as shingles of five lower-cased words, without punctuation. Shingles are weighted by
inverse document frequency in the benchmark, so shared text such as a prompt template has little effect.

1. Compute a 64-bit SimHash for every item and document window. Shingles absent from the benchmark are
   ignored, which keeps the fingerprint of an edited copy close to the original's. Per-bit prefix sums make
   each window cost one subtraction regardless of size. A window starts at every matched shingle. Windows
   with too little matched weight to reach the similarity threshold are pruned, with no loss of recall.
2. Split fingerprints into blocks to generate candidate pairs. Two fingerprints within the Hamming radius
   differ by at most ``radius // blocks`` bits in some block, and each item is indexed under all such
   variants of its blocks. An equi-join therefore finds all pairs within the radius.
3. Verify candidates by exact weighted Jaccard similarity, giving unmatched shingles full weight. This
   also uses a running sum, so the cost of a leaked item is linear in its length.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    row_number,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillmark.llm.expressions import (
    bind,
    nested_literal,
    ngram_hashes,
    indexes,
    text_key,
    text_or_empty,
    unpack_columns,
    join_findings,
    words,
)
from tillmark.operators.joins import join_lookup
from tillmark.runtime import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# At the similarity threshold, the Hamming distance between a window and its item is about 7 +/- 2.5 bits.
HAMMING_RADIUS = 14
# Weight of a shingle found in at most one item. Decreases by 1 each time the item count doubles, to a minimum of 1.
FULL_WEIGHT = 8

# The broadcast row limit is high because every corpus shingle is joined to the weights, which are only two numbers per row.
_BROADCAST_WEIGHTS = 10_000_000
_SIMHASH_BITS = 64
# Bit offset and width of each block.
_SIMHASH_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


class BenchmarkIndex(NamedTuple):
    """Search index for a benchmark. Items with the same words share one ``item`` key, which ``names`` maps to their ids."""

    names: DataFrame
    weights: DataFrame
    terms: DataFrame
    blocks: DataFrame
    sizes: list[int]
    radius: int
    shingle_words: int


def _hash_shingles(length: int) -> Column:
    return ngram_hashes(words(lower(text_or_empty()), r"[a-z\p{L}\p{M}\p{N}]+"), length)


def _simhash_bit_sums(weight: str, over_clause: str = "") -> Column:
    """Sum shingle weights for each bit position, adding where the bit is set and subtracting where it is not."""
    sums = [
        f"sum((2 * getbit(shingle, {bit}) - 1) * {weight}) {over_clause}"
        for bit in range(_SIMHASH_BITS)
    ]
    return expr(f"array({', '.join(sums)})")


def _pack_fingerprint(bits: Column) -> Column:
    return aggregate(
        bits,
        lit(0).cast("long"),
        lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit.cast("long")),
    )


def blocking_keys(fingerprint: Column, size: Column, radius: int = 0) -> Column:
    """Return the join keys for a fingerprint.

    They include at least one radius-0 key of every fingerprint of the same ``size`` within ``radius``.
    """
    variants = [
        {
            "first": offset,
            "mask": 2**width - 1,
            "flipped": sum(1 << bit for bit in bits),
        }
        for offset, width in _SIMHASH_BLOCKS
        for num_flips in range(radius // len(_SIMHASH_BLOCKS) + 1)
        for bits in combinations(range(width), num_flips)
    ]

    def build_key(variant: Column) -> Column:
        block = call_function("shiftright", fingerprint, variant["first"]).bitwiseAND(
            variant["mask"]
        )
        return xxhash64(
            size.cast("long"), variant["first"], block.bitwiseXOR(variant["flipped"])
        )

    return transform(
        nested_literal(
            variants, "array<struct<first: int, mask: long, flipped: long>>"
        ),
        build_key,
    )


def index_benchmark(
    items: DataFrame, radius: int = HAMMING_RADIUS, shingle_words: int = SHINGLE_WORDS
) -> BenchmarkIndex:
    """Build a search index from ``item_id`` and ``text``.

    Null texts and texts shorter than one shingle are skipped, as they provide no evidence of contamination.
    """
    shingled = materialize(
        items.select("item_id", _hash_shingles(shingle_words).alias("shingles"))
    )
    keyed_items = shingled.filter(F.size("shingles") > 0).withColumn(
        "item", xxhash64("shingles")
    )
    counts = (
        keyed_items.dropDuplicates(["item"])
        .select("item", explode("shingles").alias("shingle"))
        .groupBy("item", "shingle")
        .agg(count("*").alias("in_item"))
    )
    counts = materialize(counts)
    idf_weight = greatest(FULL_WEIGHT + 1 - F.length(F.bin(count("*"))), lit(1))
    weights = materialize(counts.groupBy("shingle").agg(idf_weight.alias("weight")))
    fingerprints = materialize(
        join_lookup(counts, weights, "shingle", "item")
        .groupBy("item")
        .agg(
            F.sum("in_item").alias("size"),
            expr("sum(in_item * weight) AS item_weight"),
            _pack_fingerprint(
                transform(
                    _simhash_bit_sums("in_item * weight"), lambda total: total > 0
                )
            ).alias("item_print"),
        )
    )
    keys = explode(blocking_keys(col("item_print"), col("size"), radius)).alias(
        "block_key"
    )
    return BenchmarkIndex(
        names=keyed_items.select("item", "item_id").distinct(),
        weights=weights,
        terms=counts.select(xxhash64("item", "shingle").alias("term"), "in_item"),
        blocks=fingerprints.select(keys, "item", "item_weight", "item_print"),
        sizes=sorted(
            size for (size,) in fingerprints.select("size").distinct().collect()
        ),
        radius=radius,
        shingle_words=shingle_words,
    )


def _get_weighted_shingles(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the shingles of each distinct text that occur in the benchmark, with their ``start`` and ``weight``."""
    shingles = docs.select(
        text_key().alias("text_key"),
        _hash_shingles(index.shingle_words).alias("shingles"),
    ).select(
        "text_key",
        F.size("shingles").alias("length"),
        posexplode_outer("shingles").alias("start", "shingle"),
    )
    return join_lookup(
        shingles, index.weights, "shingle", "text_key", _BROADCAST_WEIGHTS
    ).distinct()


def _chunk_shingles(shingles: DataFrame, chunk_size: int) -> DataFrame:
    """Split texts every ``chunk_size`` shingles, so row size depends on item size rather than text length.

    In each row, ``voters`` holds the matched shingles of this chunk and the next, sorted and with running
    totals. The first ``openers`` entries belong to this chunk. ``latest`` maps each offset from the first
    entry to the index of the last entry at or before that offset.
    """
    over_clause = "OVER (PARTITION BY text_key ORDER BY start ROWS UNBOUNDED PRECEDING)"
    prev_bit_sums = expr(
        "transform(votes, (total, bit) -> total - (2 * getbit(shingle, bit) - 1) * weight)"
    )
    shingle_struct = struct(
        "start", "weight", "mass", "votes", prev_bit_sums.alias("votes_before")
    )
    chunk_start = col("start") - col("start") % chunk_size
    starts = col("voters.start")

    def forward_fill_indexes(offsets: Column) -> Column:
        return transform(
            indexes(F.size(offsets) - 1),
            lambda i: array_repeat(i, offsets[i + 1] - offsets[i]),
        )

    return (
        shingles.withColumns(
            {
                "votes": _simhash_bit_sums("weight", over_clause),
                "mass": expr(f"sum(weight) {over_clause}"),
            }
        )
        .withColumn("voter", shingle_struct)
        .withColumn("origin", explode(array(chunk_start, chunk_start - chunk_size)))
        .groupBy("text_key", "length", "origin")
        .agg(
            sort_array(collect_list("voter")).alias("voters"),
            count_if(chunk_start == col("origin")).alias("openers"),
        )
        .filter("openers > 0")
        .withColumn("latest", flatten(bind(starts, forward_fill_indexes)))
    )


def _fingerprint_windows(
    chunks: DataFrame, sizes: list[int], threshold: float
) -> DataFrame:
    """Compute the ``fingerprint`` and total weight of windows of the given ``sizes`` that could reach ``threshold``."""
    shingles = col("voters")

    def build_window(start_idx: Column, end_idx: Column) -> Column:
        first = shingles[start_idx]
        last = shingles[end_idx]
        matched_weight = last["mass"] - first["mass"] + first["weight"]
        total_weight = matched_weight + FULL_WEIGHT * (
            least("size", "length") - (end_idx - start_idx + 1)
        )
        fingerprint = _pack_fingerprint(
            zip_with(
                last["votes"], first["votes_before"], lambda end, start: end > start
            )
        )
        fields = (
            first["start"].alias("start"),
            total_weight.alias("window_weight"),
            fingerprint.alias("fingerprint"),
        )
        return when(matched_weight / total_weight >= threshold, struct(*fields))

    def build_window_from(start_idx: Column) -> Column:
        end_offset = (
            shingles[start_idx]["start"] - shingles[0]["start"] + col("size") - 1
        )
        return bind(
            coalesce(get("latest", end_offset), F.size(shingles) - 1),
            lambda end_idx: build_window(start_idx, end_idx),
        )

    feasible_sizes = F.filter(
        nested_literal(sizes, "array<int>"),
        lambda n: F.size(shingles) / least(n, "length") >= threshold,
    )
    windows = array_compact(
        transform(indexes(col("openers").cast("int")), build_window_from)
    )
    return chunks.withColumn("size", explode(feasible_sizes)).select(
        "text_key", "size", inline(windows)
    )


def _find_candidate_pairs(windows: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Join ``windows`` to benchmark items of the same size whose fingerprints are within the Hamming radius."""
    probes = windows.withColumn(
        "block_key", explode(blocking_keys(col("fingerprint"), col("size")))
    )
    return (
        join_lookup(probes, index.blocks, "block_key", "text_key")
        .filter(
            bit_count(col("fingerprint").bitwiseXOR(col("item_print"))) <= index.radius
        )
        .select("text_key", "item", "start", "size", "window_weight", "item_weight")
        .distinct()
    )


def _with_overlap(
    candidates: DataFrame, shingles: DataFrame, index: BenchmarkIndex
) -> DataFrame:
    """Add ``overlap``, the weighted intersection of window and item, to materialized ``candidates``.

    Within a window, a shingle counts at most as many times as it occurs in the item, earliest occurrences
    first. Each occurrence therefore contributes to a contiguous range of window starts, so a running sum
    over the text adds its weight at the start of that range and subtracts it after the end.
    """
    chunk_start = col("start") - col("start") % col("size")
    candidate_shingles = (
        candidates.select(
            "text_key",
            "item",
            "size",
            explode(array(chunk_start, chunk_start + col("size"))).alias("origin"),
        )
        .distinct()
        .withColumn("start", explode(expr("sequence(origin, origin + size - 1)")))
        .join(shingles, ["text_key", "start"])
        .withColumn("term", xxhash64("item", "shingle"))
    )
    occurrence = row_number().over(
        Window.partitionBy("text_key", "term").orderBy("start")
    )
    prev_start = lag("start").over(
        Window.partitionBy("text_key", "term", "turn").orderBy("start")
    )
    deltas = (
        join_lookup(candidate_shingles, index.terms, "term", "text_key")
        .withColumn("turn", occurrence % col("in_item"))
        .withColumn("since", greatest(prev_start, col("start") - col("size")) + 1)
        .selectExpr(
            "text_key",
            "item",
            "stack(2, since, weight, start + 1, -weight) AS (start, change)",
        )
    )
    overlap = F.sum("change").over(
        Window.partitionBy("text_key", "item").orderBy("start")
    )
    running_totals = candidates.unionByName(
        deltas, allowMissingColumns=True
    ).withColumn("overlap", overlap)
    return running_totals.filter(isnull("change"))


def find_contamination(
    docs: DataFrame, index: BenchmarkIndex, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the best match's ``similarity`` and word offset for each matching ``text_key`` and ``item_id`` pair."""
    shingles = materialize(_get_weighted_shingles(docs, index))
    windows = _fingerprint_windows(
        _chunk_shingles(shingles, max(index.sizes, default=1)), index.sizes, threshold
    )
    best_matches = (
        _with_overlap(
            materialize(_find_candidate_pairs(windows, index)), shingles, index
        )
        .withColumn(
            "similarity", expr("overlap / (window_weight + item_weight - overlap)")
        )
        .filter(col("similarity") >= threshold)
        .groupBy("text_key", "item")
        .agg(
            F.max("similarity").alias("similarity"),
            expr("min_by(start, (-similarity, start)) AS start"),
        )
    )
    return join_lookup(best_matches, index.names, "item", "text_key").drop("item")


def flag_contamination(
    docs: DataFrame, index: BenchmarkIndex, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched ``item_ids`` and their highest ``similarity`` to every row of ``docs``.

    A text shorter than an item is compared as a whole. Null texts and texts shorter than a shingle are
    not flagged, and get no items and a similarity of 0. Matching an item with a null id sets the flag
    but adds nothing to ``item_ids``.
    """
    matches = (
        find_contamination(docs, index, threshold)
        .groupBy("text_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return unpack_columns(
        join_findings(docs, materialize(matches)),
        contaminated=col("similarity").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        similarity=coalesce("similarity", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, index: BenchmarkIndex, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    contaminated_keys = (
        find_contamination(docs, index, threshold)
        .select("text_key", lit(True).alias("leaks"))
        .distinct()
    )
    return unpack_columns(
        join_findings(docs, materialize(contaminated_keys)).filter(isnull("leaks"))
    )
