"""DataFrame size estimation and hot key detection. These affect query plans, never results."""

from dataclasses import dataclass, field
from functools import lru_cache
from operator import itemgetter
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import files
from quayside.sources.workspace import materialize

# Session settings: the maximum stored bytes and rows to broadcast, and the row count at which a key is hot.
SMALL_TABLE_BYTES = "spark.quayside.smallTableBytes"
SMALL_TABLE_ROWS = "spark.quayside.smallTableRows"
HOT_KEY_ROWS = "spark.quayside.hotKeyRows"
# Target rows per task for steps that hold several copies of their rows in memory.
TASK_ROWS = "spark.quayside.taskRows"
_DEFAULTS = {
    SMALL_TABLE_BYTES: 10 * 1024 * 1024,
    SMALL_TABLE_ROWS: 500_000,
    HOT_KEY_ROWS: 200_000,
    TASK_ROWS: 100_000,
}

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 100

# A key smaller than this fraction of an average shuffle partition does not benefit from being split.
_HOT_KEY_PARTITION_FRACTION = 1 / 16


@dataclass
class _HotKeyCacheEntry:
    """Cached hot keys for one DataFrame column. The lock blocks only callers that need this entry."""

    lock: Lock = field(default_factory=Lock)
    hot: list | None = None


_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, _HotKeyCacheEntry]] = (
    WeakKeyDictionary()
)
_hot_key_cache_lock = Lock()


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def input_file_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files.

    Unlike the optimizer's estimate, this ignores filters and column pruning, so it is a safe upper
    bound for anything selected or aggregated from those files.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame is known to be small enough to broadcast.

    Parquet can compress millions of similar rows into a few bytes, so footer row counts are checked too.
    """
    n_bytes = input_file_bytes(df)
    if n_bytes > _get_int_setting(df, SMALL_TABLE_BYTES):
        return False
    parquet_uris = tuple(uri for uri in df.inputFiles() if uri.endswith(".parquet"))
    return _cached_row_count(
        df.sparkSession, parquet_uris, n_bytes
    ) <= _get_int_setting(df, SMALL_TABLE_ROWS)


@lru_cache(maxsize=256)
def _cached_row_count(spark: SparkSession, uris: tuple[str, ...], n_bytes: int) -> int:
    """Count Parquet rows, cached across joins. ``n_bytes`` is in the cache key to detect overwritten files."""
    return files.count_parquet_rows(spark, uris)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether a join side is small, or estimated by Spark to be within the auto-broadcast threshold."""
    if input_file_bytes(df) <= _get_int_setting(df, SMALL_TABLE_BYTES):
        return is_small(df)
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if is_small(df) else df


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate of large tables so that joins can detect that the result is small."""
    return summary if is_small(summary) else materialize(summary)


def repartition_by_row_count(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key with a target row count per task, so that more rows mean more tasks, not larger ones."""
    if is_small(df):
        return df.repartition(key)
    num_partitions = -(-df.count() // _get_int_setting(df, TASK_ROWS))
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), key
    )


def salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets: enough to spread hot keys evenly across shuffle partitions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that have too many rows for one task.

    Small tables have no hot keys. For larger ones, the key column is sampled once per DataFrame
    and the result is cached across joins.
    """
    if is_small(df):
        return []
    with _hot_key_cache_lock:
        entry = _hot_key_cache.setdefault(df, {}).setdefault(key, _HotKeyCacheEntry())
    with entry.lock:
        if entry.hot is None:
            entry.hot = _sample_hot_keys(df, key)
        return entry.hot


def _sample_hot_keys(df: DataFrame, key: str) -> list:
    """Find all hot keys by sampling. The minimum partition fraction limits them to 16 per partition."""
    hot_key_threshold = _get_int_setting(df, HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_key_threshold)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = counts.agg(F.sum("count")).scalar() * (
        _HOT_KEY_PARTITION_FRACTION / num_partitions
    )
    hot_key_counts = counts.where(
        F.col("count")
        >= F.greatest(F.lit(hot_key_threshold * fraction), skew_threshold)
    )
    return [
        value
        for value, _ in sorted(
            hot_key_counts.collect(), key=itemgetter(1), reverse=True
        )
    ]
