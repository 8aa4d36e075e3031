"""Equi-joins that broadcast a small side and otherwise salt the hot keys.

Adaptive query execution splits skewed partitions only in some plans: not on the right of a left join, and
not next to an aggregate. Both plan shapes are common here, so hot keys are salted explicitly.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import single_bit_mask
from quayside.scaling.sizing import (
    salt_bucket_count,
    find_hot_keys,
    is_small,
    will_be_broadcast,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Bloom filter size in 64-bit words, enough for about ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    *,
    keys_from: DataFrame | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table that has few rows per key.

    Set ``has_copies`` if rows sharing a key are duplicates, to deduplicate ``table`` on the join keys.
    Hot keys are detected on the first column of ``on``. If ``facts`` is expensive to compute, pass the
    stored table its keys come from as ``keys_from``.
    """
    if not will_be_broadcast(table):
        return salted_join(
            facts, table, on, how, keys_from=keys_from, has_copies=has_copies
        )
    return facts.join(
        F.broadcast(table.dropDuplicates(list(on)) if has_copies else table),
        list(on),
        how,
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    *,
    keys_from: DataFrame | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Shuffle-based :func:`lookup_join`, for a table that is too large to broadcast or grows with the facts."""
    join_keys = list(on)
    hot_keys = find_hot_keys(facts if keys_from is None else keys_from, on[0])
    if hot_keys:
        facts = _add_salt(facts, on[0], spread=hot_keys)
        table = _add_salt(table, on[0], copied=hot_keys)
        join_keys.append("_salt")
    if has_copies:
        # Deduplicate after salting so that this step and the join share a shuffle.
        table = table.dropDuplicates(join_keys)
    return facts.join(table, join_keys, how).drop("_salt")


def pairing_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "left",
    *,
    keys_from: tuple[DataFrame | None, DataFrame] | None = None,
) -> DataFrame:
    """Join two extracts many-to-many, producing one row per matching pair.

    ``keys_from`` gives the stored tables used to detect each side's hot keys; its first item is None if
    ``left`` has one row per key. ``right`` must still contain every key of its source table.
    """
    if will_be_broadcast(right):
        return left.join(F.broadcast(right), key, how)
    hot_left, hot_right = (
        [] if side is None else find_hot_keys(side, key)
        for side in keys_from or (left, right)
    )
    hot_right = [
        value for value in hot_right if value is not None and value not in hot_left
    ]
    if not hot_left and not hot_right:
        return left.join(right, key, how)
    left = _add_salt(left, key, spread=hot_left, copied=hot_right)
    right = _add_salt(right.dropna(subset=key), key, spread=hot_right, copied=hot_left)
    joined = left.join(right.withColumn("_found", F.lit(True)), [key, "_salt"], how)
    # A key that is hot on the right always has a match, so drop replicas left unmatched in their salt bucket.
    return joined.where(F.col("_found") | ~isin_null_safe(key, hot_right)).drop(
        "_salt", "_found"
    )


def weighted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "left",
    *,
    keys_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Variant of :func:`pairing_join` for aggregations that avoids generating every pair.

    Identical rows of ``right`` are pre-aggregated, and ``weight`` holds the number of pairs each joined row
    represents. The cost stays linear even if one key is heavily duplicated on both sides.
    """
    left_source, right_source = keys_from or (left, right)
    if not will_be_broadcast(right):
        right = repartition_by_key(right, key, right_source)
    right_counts = right.groupBy(right.columns).agg(F.count("*").alias("_copies"))
    joined = lookup_join(
        with_weight(left), right_counts, [key], how, keys_from=left_source
    )
    return joined.withColumn(
        "weight", F.col("weight") * F.coalesce("_copies", F.lit(1))
    ).drop("_copies")


def bloom_filter_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Left or anti join to a table that lacks most of the fact keys, without shuffling every fact row.

    The table's keys are broadcast as a fixed-size Bloom filter. Fact rows it rules out have no match and skip
    the shuffle; the rest go through ``join_fn``. A saturated filter only sends more rows through the join.
    """
    key_types_match = facts.select(*on).dtypes == table.select(*on).dtypes
    if not key_types_match or is_small(facts) or will_be_broadcast(table):
        return join_fn(facts, table)
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = single_bit_mask(key_hash).bitwiseOR(
        single_bit_mask(F.shiftright(key_hash, 6))
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = facts.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    candidates, unmatched = (
        probed.where(condition).select(facts.columns)
        for condition in (may_match, ~may_match)
    )
    return join_fn(candidates, table).unionByName(unmatched, allowMissingColumns=True)


def with_weight(df: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1, unless the column already exists from a :func:`weighted_join`."""
    return (
        df if "weight" in df.columns else df.withColumn("weight", F.lit(1).cast("long"))
    )


def distinct_by_key(df: DataFrame, key: str, *, keys_from: DataFrame) -> DataFrame:
    """Return the distinct rows, pre-partitioned for a join or window on ``key`` where possible."""
    return repartition_by_key(df, key, keys_from).distinct()


def repartition_by_key(df: DataFrame, key: str, keys_from: DataFrame) -> DataFrame:
    """Repartition by key so that an aggregation and the next step share a shuffle, unless a key is hot."""
    return df if find_hot_keys(keys_from, key) else df.repartition(key)


def isin_null_safe(key: str, values: Sequence) -> Column:
    """Check whether a column's value is in ``values``, treating null as equal to null."""
    in_values = F.col(key).isin([value for value in values if value is not None])
    return (
        F.col(key).isNull() | in_values
        if None in values
        else F.col(key).isNotNull() & in_values
    )


def _add_salt(
    df: DataFrame, key: str, spread: Sequence = (), copied: Sequence = ()
) -> DataFrame:
    """Distribute ``spread`` keys across the salt buckets and replicate ``copied`` keys to all of them.

    Other keys get salt 0. The salt is derived from the partition ID, which separates even exact
    duplicates and gives the same salts when a task is retried after executor loss.
    """
    num_buckets = salt_bucket_count(df)
    salt = F.when(
        isin_null_safe(key, spread), F.spark_partition_id() % num_buckets
    ).otherwise(0)
    df = df.withColumn("_salt", salt)
    if not copied:
        return df
    max_salt = F.when(isin_null_safe(key, copied), num_buckets - 1).otherwise(
        F.col("_salt")
    )
    return df.withColumn("_salt", F.explode(F.sequence("_salt", max_salt)))
