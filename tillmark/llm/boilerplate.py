"""Remove lines that many sites share: menus, footers, cookie notices and licence lines.

Boilerplate is identified by distinct site count, not frequency: a line repeated a million times on one site
is kept. Each line hash gets a HyperLogLog sketch of its sites. Sketches are merged map-side, so a very
common line shuffles only one small row per task, and sketches from separate crawls can be merged later.
Exact counts are computed only for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tillmark.llm.expressions import (
    bind,
    indexes,
    text_key,
    text_or_empty,
    unpack_columns,
    join_findings,
)
from tillmark.operators.joins import join_lookup
from tillmark.runtime import materialize, union_all

MIN_SITES = 5

_SKETCH_BITS = 12
# Estimates within six standard errors or two sites of the threshold are verified with an exact count.
_RELATIVE_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)
_ABSOLUTE_ERROR_MARGIN = 2


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _explode_line_hashes(docs: DataFrame, owner_key: Column) -> DataFrame:
    """Return one row per non-blank line, with its ``owner`` key, ``position`` and ``line`` hash."""
    content = btrim("content", lit(" \t\r\f\v"))
    # Explode a single-element array so the key is evaluated once per document rather than once per line.
    keyed_docs = docs.select(explode(array(owner_key)).alias("owner"), "text")
    return (
        keyed_docs.select(
            "owner",
            posexplode(_split_lines(text_or_empty())).alias("position", "content"),
        )
        .filter(content != "")
        .select("owner", "position", xxhash64(content).alias("line"))
    )


def build_line_sketches(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites containing each ``line`` hash. Null counts as one site."""
    line_sites = _explode_line_hashes(docs, xxhash64(site))
    return line_sites.groupBy("line").agg(
        hll_sketch_agg("owner", _SKETCH_BITS).alias("sketch")
    )


def merge_sketches(*partial_sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_line_sketches` results from separate parts of a corpus."""
    return (
        union_all(partial_sketches)
        .groupBy("line")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return ``line`` hashes found on at least ``min_sites`` sites, with a ``sites`` count and an ``exact`` flag.

    Pass ``sketches`` to reuse precomputed sketches of ``docs``.
    """
    error_margin = max(_ABSOLUTE_ERROR_MARGIN, _RELATIVE_ERROR_MARGIN * min_sites)
    sketches = build_line_sketches(docs, site) if sketches is None else sketches
    estimates = sketches.select("line", hll_sketch_estimate("sketch").alias("sites"))
    candidates = materialize(estimates.filter(col("sites") >= min_sites - error_margin))
    is_certain = col("sites") > min_sites + error_margin
    exact_counts = (
        join_lookup(
            _explode_line_hashes(docs, xxhash64(site)),
            candidates.filter(~is_certain).select("line"),
            "line",
            "owner",
        )
        .groupBy("line")
        .agg(count_distinct("owner").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_certain).withColumn("exact", lit(False))
    return materialize(
        approx_counts.unionByName(exact_counts.withColumn("exact", lit(True)))
    )


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the materialized ``lines`` from ``text`` by hash, and add ``n_lines`` and ``n_removed_lines``."""
    matches = join_lookup(
        _explode_line_hashes(docs, text_key()), lines.select("line"), "line", "owner"
    )
    removals = matches.groupBy(col("owner").alias("text_key")).agg(
        collect_set("position").alias("cut")
    )
    text, to_remove = col("row.text"), col("cut")
    remaining_lines = bind(
        _split_lines(text),
        lambda arr: transform(
            array_except(indexes(size(arr)), to_remove), lambda i: arr[i]
        ),
    )
    return unpack_columns(
        join_findings(docs, materialize(removals)),
        text=when(to_remove.isNull(), text).otherwise(
            array_join(remaining_lines, "\n")
        ),
        n_lines=when(text != "", size(_split_lines(text))).otherwise(0).cast("long"),
        n_removed_lines=coalesce(array_size(to_remove), lit(0)).cast("long"),
    )


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site: Column | str = "source"
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites, keeping every row of ``docs``.

    Lines are compared after trimming whitespace, and blank lines are always kept. Null and empty texts
    have no lines and are unchanged; a text containing only boilerplate becomes empty. Duplicate rows do not
    increase the site count and are all returned.
    """
    return remove_lines(docs, find_boilerplate_lines(docs, min_sites, site))
