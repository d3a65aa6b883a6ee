"""Temperature sampling: rebalance the token shares of sources and sample documents to match.

Weights are the shares raised to an exponent between 0 (uniform weights) and 1 (original shares). Each
source's documents are hashed into blocks, which are read in a new pseudo-random order every epoch until
the source's token budget is reached. The sampling plan has one row per source, so applying it takes a
lookup join and does not require sorting the texts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tillmark.llm.expressions import (
    pack_columns,
    text_or_empty,
    uniform,
    unpack_columns,
    words,
)
from tillmark.operators.joins import join_lookup
from tillmark.operators.ordering import rank_rows
from tillmark.runtime import materialize

# Each job evaluates every possible midpoint of the next seven bisection steps. Three jobs give 21 bits of precision.
_BISECTION_STEPS_PER_JOB = 7
_BISECTION_JOBS = 3


class MixtureSettings(NamedTuple):
    """Settings for sampling a mixture of sources.

    ``target_entropy`` is the entropy of the weights as a fraction of the entropy of uniform weights.
    Rebalancing stops short of this target if a source would be repeated more than ``max_epochs`` times.
    ``budget`` is the number of tokens to sample and defaults to the corpus total.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0


def _find_sampling_exponent(
    sources: DataFrame, budget: int, settings: MixtureSettings
) -> float:
    """Bisect for the smallest exponent within the entropy and epoch limits. Both quantities decrease as it grows."""
    power = F.pow("tokens", "exponent")
    entropy = log(F.sum(power)) - F.sum(power * log(power)) / F.sum(power)
    peak_epochs = F.max(power / col("tokens")) * budget / F.sum(power)
    exceeds_limits = (entropy > settings.target_entropy * log(count("*")) + 1e-12) | (
        peak_epochs > settings.max_epochs
    )
    low, high, num_intervals = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        step = (high - low) / num_intervals
        midpoints = transform(
            sequence(lit(1), lit(num_intervals - 1)), lambda i: low + i * step
        )
        candidates = (
            sources.select("tokens", explode(midpoints).alias("exponent"))
            .groupBy("exponent")
            .agg(exceeds_limits)
        )
        low = max(
            [
                low,
                *[exponent for exponent, exceeded in candidates.collect() if exceeded],
            ]
        )
        high = low + step
    return high


def temperature_weights(
    sources: DataFrame, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` to materialized ``sources``, whose ``tokens`` must be positive."""
    total_tokens = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total_tokens if settings.budget is None else settings.budget
    if total_tokens and budget > settings.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total_tokens} in at most {settings.max_epochs} epochs"
        )
    exponent = _find_sampling_exponent(sources, budget, settings)
    power = F.pow("tokens", exponent)
    weight = power / lit(sources.agg(F.sum(power)).first()[0])
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": F.round(weight * budget).cast("long"),
        }
    )


def _block_id() -> Column:
    return pmod("draw", "blocks")


def _block_shuffle_key(epoch_col: str, seed: int) -> Column:
    """Return the sort key that permutes a source's blocks for the given epoch."""
    return xxhash64("source_key", _block_id(), epoch_col, lit(seed))


def _find_quota_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find each source's cutoff, ``stop``: the block and document at which the last epoch first exceeds the quota."""
    keyed_docs = join_lookup(doc_sizes, quotas, "source_key", "draw").withColumn(
        "turn", _block_shuffle_key("last_epoch", seed)
    )
    blocks = keyed_docs.groupBy("source_key", "turn", "rest").agg(
        F.sum("tokens").alias("tokens")
    )
    ranked = rank_rows(blocks, ["source_key", "turn"], running="tokens").rows
    token_offset = col("running_tokens") - col("tokens")
    limits = materialize(
        ranked.groupBy("source_key").agg(
            F.min(token_offset + col("rest")).alias("limit")
        )
    )
    cutoff_blocks = (
        join_lookup(ranked, limits, "source_key", "turn")
        .filter((token_offset <= col("limit")) & (col("limit") < col("running_tokens")))
        .select(
            "source_key",
            col("turn").alias("last_turn"),
            (col("limit") - token_offset).alias("room"),
        )
    )
    return (
        join_lookup(keyed_docs, materialize(cutoff_blocks), "source_key", "draw")
        .filter("turn = last_turn")
        .groupBy("source_key", "turn", "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "filled",
            F.sum("tokens").over(Window.partitionBy("source_key").orderBy("draw")),
        )
        .filter("filled > room")
        .groupBy("source_key")
        .agg(F.min(struct("turn", "draw")).alias("stop"))
    )


class Mixture(NamedTuple):
    """Source ``weights`` and the sampled ``documents``, unchanged, with one row for each time a document is sampled.

    ``schedule`` has the same rows plus their zero-based ``epoch``, their ``block`` and the block's ``order``.
    Sorting by ``order`` interleaves the sources by weight, and each source finishes one epoch before the next.
    """

    weights: DataFrame
    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    settings: MixtureSettings = MixtureSettings(),
    tokens: Column | None = None,
) -> Mixture:
    """Sample whole documents from ``docs``, up to the token quota of each ``source``.

    ``tokens`` is a document's token count and defaults to its word count.

    Documents without tokens, such as null and empty texts, are never sampled. A null source is treated as
    its own source. Rows with the same id and text are sampled together. The result does not depend on
    partitioning.
    """
    token_count = size(words(text_or_empty())) if tokens is None else tokens
    has_tokens = col("text").rlike(r"\S") if tokens is None else tokens > 0
    keys = {
        "source_key": xxhash64("source"),
        "draw": xxhash64("doc_id", "text", lit(settings.seed)),
    }
    non_empty_docs = docs.filter(has_tokens)
    doc_sizes = materialize(
        pack_columns(
            non_empty_docs,
            **keys,
            source=col("source"),
            tokens=token_count.cast("long"),
        ).drop("row")
    )
    sources = materialize(
        doc_sizes.groupBy("source_key", "source").agg(F.sum("tokens").alias("tokens"))
    )
    weights = temperature_weights(sources, settings)
    quotas = weights.selectExpr(
        "source_key",
        f"ceil(tokens / {settings.block_tokens}) AS blocks",
        "quota / tokens AS epochs",
        "quota div tokens AS last_epoch",
        "quota % tokens AS rest",
    )
    plan = materialize(
        quotas.join(_find_quota_cutoffs(doc_sizes, quotas, settings.seed), "source_key")
    )
    sampled = (
        join_lookup(pack_columns(non_empty_docs, **keys), plan, "source_key", "draw")
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .withColumn("turn", _block_shuffle_key("epoch", settings.seed))
        .filter(
            (col("epoch") < col("last_epoch")) | (struct("turn", "draw") < col("stop"))
        )
    )
    order = (col("epoch") + uniform(col("turn"))) / col("epochs")
    schedule = unpack_columns(
        sampled, epoch=col("epoch"), block=_block_id(), order=order
    )
    return Mixture(weights.drop("source_key"), unpack_columns(sampled), schedule)
