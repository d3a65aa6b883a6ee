"""A lookup join that handles skewed join keys, such as a best-selling product."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, pmod, sequence

from tillmark.runtime import BROADCAST_KEY_LIMIT, fits_broadcast, materialize
from tillmark.sources.partitioning import repartition_if_large

# This value (N) also sets the skew threshold: a hot key has over 1/N of the rows, so fewer than N keys are hot.
_NUM_SALT_BUCKETS = 1000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` with one row, or a small bounded number, per ``key``.

    The lookup is broadcast if it is no larger than ``broadcast_limit`` narrow rows. Otherwise a shuffle
    join is used, with hot keys salted by a hash of the ``spread_by`` column. The number of tasks
    scales with the input files of ``rows``.
    """
    if fits_broadcast(lookup, broadcast_limit):
        return rows.join(broadcast(lookup), key, how)
    key_counts = rows.groupBy(key).count()
    is_hot = col("count") * _NUM_SALT_BUCKETS > key_counts.agg(F.sum("count")).scalar()
    hot_keys = broadcast(
        materialize(
            key_counts.filter(is_hot).select(
                key, lit(_NUM_SALT_BUCKETS).alias("_salts")
            )
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(F.hash(spread_by), num_salts)
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn("_salt", salt_values)
    partitioned_rows = repartition_if_large(salted_rows.drop("_salts"), key, "_salt")
    return partitioned_rows.join(
        salted_lookup.drop("_salts"), [key, "_salt"], how
    ).drop("_salt")
